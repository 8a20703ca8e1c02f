SELECT month, finding, count(*) AS n_records,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       min(record_id) AS first_record_id
FROM (
    SELECT record_id, date_trunc('month', r.received_at)::DATE AS month,
           CASE WHEN coalesce(r.record_text, '') = '' THEN 'no_text'
                WHEN NOT is_valid THEN 'short_header'
                WHEN record_id > min(record_id) OVER (PARTITION BY r.record_text) THEN 'repeat'
                WHEN article_id IS NULL OR revision_id IS NULL THEN 'bad_id'
                WHEN edited_at IS NULL THEN 'bad_time'
                WHEN len(lines) <> 13 THEN 'wrong_length'
                WHEN [line[1] FOR line IN tokens] <> [
                    'REVISION', 'CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK',
                    'OTHER', 'EXTERNAL', 'TEMPLATE', 'COMMENT', 'MINOR', 'TEXTDATA'
                ] THEN 'wrong_tag'
                WHEN r.received_at > edited_at + INTERVAL 24 HOUR THEN 'late'
                ELSE 'ok' END AS finding
    FROM log_records AS r LEFT JOIN edits USING (record_id)
)
GROUP BY month, finding
