WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY edited_at, revision_id) AS place
    FROM timed WHERE text_size IS NOT NULL
),
returns AS (
    SELECT *, lag(place) OVER (PARTITION BY title, text_size, category_set, link_set ORDER BY place) AS back_to
    FROM numbered
)
SELECT r.revision_id, r.title, r.editor, restored.revision_id AS restored_revision_id,
       r.place - back_to - 1 AS n_undone, undone.editor AS undone_editor,
       (epoch_us(r.edited_at) - epoch_us(undone.edited_at)) // 1000000 AS seconds_stood
FROM returns AS r
JOIN numbered AS restored ON restored.title = r.title AND restored.place = back_to
JOIN numbered AS undone ON undone.title = r.title AND undone.place = back_to + 1
WHERE r.place > back_to + 1
