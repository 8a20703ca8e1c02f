SELECT editor, started_at, max(edited_at) AS ended_at, count(*) AS n_edits, count(DISTINCT title) AS n_articles
FROM (
    SELECT *, max(edited_at) FILTER (starts) OVER (PARTITION BY editor ORDER BY edited_at) AS started_at
    FROM (
        SELECT editor, title, edited_at,
               coalesce(edited_at > lag(edited_at) OVER career + INTERVAL 30 MINUTE, true) AS starts
        FROM timed WINDOW career AS (PARTITION BY editor ORDER BY edited_at)
    )
)
GROUP BY editor, started_at
