SELECT file_name, record_no::INTEGER AS record_no, record_text,
       len(string_split(rtrim(split_part(record_text, chr(10), 1), ' '), ' ')) >= 6 AS is_valid
FROM (
    SELECT file_name, generate_subscripts(pieces, 1) AS record_no, unnest(pieces) AS record_text
    FROM (
        SELECT file_name, [p FOR p IN string_split(file_text, chr(10) || chr(10)) IF p <> ''] AS pieces
        FROM dump_files
    )
)
