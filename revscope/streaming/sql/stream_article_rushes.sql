SELECT title, started_at, max(edited_at) AS ended_at, count(*) AS n_edits,
       count(*) FILTER (is_anonymous) AS n_anonymous
FROM (
    SELECT *, max(edited_at) FILTER (starts) OVER (PARTITION BY title ORDER BY edited_at) AS started_at
    FROM (
        SELECT title, edited_at, is_anonymous,
               coalesce(edited_at > lag(edited_at) OVER article + INTERVAL 60 MINUTE, true) AS starts
        FROM edits WHERE edited_at IS NOT NULL
        WINDOW article AS (PARTITION BY title ORDER BY edited_at)
    )
)
GROUP BY title, started_at HAVING count(*) >= 5
