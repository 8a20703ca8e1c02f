WITH RECURSIVE peeled AS (
    SELECT DISTINCT 0 AS turn, editor, title, false AS is_settled
    FROM revisions WHERE NOT starts_with(editor, 'ip:')
    UNION ALL
    SELECT turn + 1, editor, title, min(degree) OVER () >= 5
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY editor), count(*) OVER (PARTITION BY title)) AS degree
        FROM peeled WHERE NOT is_settled
    )
    QUALIFY degree >= 5
)
SELECT 'editor' AS kind, editor AS name, count(*) AS degree FROM peeled WHERE is_settled GROUP BY editor
UNION ALL
SELECT 'article', title, count(*) FROM peeled WHERE is_settled GROUP BY title
