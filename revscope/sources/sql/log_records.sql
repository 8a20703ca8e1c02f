-- Every delivered record, cut into lines and tokens.
SELECT *, coalesce(len(tokens[1]) >= 6, false) AS is_valid
FROM (
    SELECT record_id, received_at, record_text,
           string_split(record_text, chr(10)) AS lines,
           [string_split(rtrim(line, ' '), ' ') FOR line IN lines] AS tokens
    FROM revision_log
)
