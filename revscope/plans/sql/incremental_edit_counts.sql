SELECT kind, name, count(*) AS n_edits, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT date_trunc('quarter', received_at)) AS n_batches
FROM (
    SELECT 'article' AS kind, title AS name, day, received_at FROM edits
    UNION ALL
    SELECT 'editor', editor, day, received_at FROM edits WHERE NOT is_anonymous
)
GROUP BY kind, name
