SELECT editor, count(*) AS n_edits, sum(greatest(change, 0))::BIGINT AS size_added,
       sum(greatest(-change, 0))::BIGINT AS size_removed, count(*) FILTER (place = 1) AS n_created
FROM (
    SELECT editor, text_size - lag(text_size, 1, 0) OVER article AS change, row_number() OVER article AS place
    FROM timed WHERE text_size IS NOT NULL
    WINDOW article AS (PARTITION BY title ORDER BY edited_at, revision_id)
)
GROUP BY editor
