SELECT title, least(editor, opponent) AS editor_a, greatest(editor, opponent) AS editor_b,
       count(*) FILTER (editor < opponent) AS n_by_a, count(*) FILTER (editor > opponent) AS n_by_b,
       min(edited_at) AS first_at, max(edited_at) AS last_at
FROM (
    SELECT title, editor, edited_at, lag(editor) OVER article AS opponent
    FROM (
        SELECT *, {'size': text_size, 'categories': category_set, 'links': link_set} AS state
        FROM timed WHERE text_size IS NOT NULL
    )
    WINDOW article AS (PARTITION BY title ORDER BY edited_at, revision_id)
    QUALIFY editor <> opponent AND state = lag(state, 2) OVER article AND state <> lag(state) OVER article
)
GROUP BY ALL HAVING n_by_a > 0 AND n_by_b > 0
