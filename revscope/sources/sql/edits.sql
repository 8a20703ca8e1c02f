-- The valid records with all their fields.
SELECT record_id, received_at, record_text,
       CASE WHEN regexp_full_match(tokens[1][2], '[0-9]{1,18}') THEN tokens[1][2]::BIGINT END AS article_id,
       CASE WHEN regexp_full_match(tokens[1][3], '[0-9]{1,18}') THEN tokens[1][3]::BIGINT END AS revision_id,
       tokens[1][4] AS title,
       ts_text,
       CASE WHEN strftime(loose_day, '%Y-%m-%d') = split_part(ts_text, 'T', 1) AND year(loose_day) >= 1
            THEN loose_day::DATE END AS day,
       CASE WHEN strftime(loose_time, '%Y-%m-%dT%H:%M:%SZ') = ts_text AND year(loose_time) >= 1
            THEN loose_time END AS edited_at,
       tokens[1][6] AS editor,
       tokens[1][7] AS editor_id,
       starts_with(tokens[1][6], 'ip:') AS is_anonymous,
       coalesce(lines[2], '') AS category_line,
       coalesce(names[2], []) AS categories,
       coalesce(names[3], []) AS images,
       coalesce(names[4], []) AS main_links,
       coalesce(names[5], []) AS talk_links,
       coalesce(names[6], []) AS user_links,
       coalesce(names[7], []) AS user_talk_links,
       coalesce(names[8], []) AS other_links,
       coalesce(names[9], []) AS external_links,
       coalesce(names[10], []) AS templates,
       CASE WHEN contains(lines[11], ' ') THEN substr(lines[11], instr(lines[11], ' ') + 1)
            WHEN lines[11] IS NOT NULL THEN '' END AS comment_text,
       CASE tokens[12][2] WHEN '1' THEN true WHEN '0' THEN false END AS is_minor,
       CASE WHEN regexp_full_match(tokens[13][2], '[0-9]{1,18}') THEN tokens[13][2]::BIGINT END AS text_size
FROM (
    SELECT *,
           tokens[1][5] AS ts_text,
           try_strptime(split_part(tokens[1][5], 'T', 1), '%Y-%m-%d') AS loose_day,
           try_strptime(tokens[1][5], '%Y-%m-%dT%H:%M:%SZ') AS loose_time,
           [[name FOR name IN line[2:] IF name <> ''] FOR line IN tokens] AS names
    FROM log_records
    WHERE is_valid
)
