SELECT title, created_at, creator, revision_id AS last_revision_id, edited_at AS last_edited_at, text_size,
       category_set AS categories, n_edits, n_editors, main_editor
FROM latest
JOIN (
    SELECT title, min(edited_at) AS created_at, first(editor ORDER BY edited_at, revision_id) AS creator,
           count(*) AS n_edits, count(DISTINCT editor) AS n_editors
    FROM timed GROUP BY title
) USING (title)
LEFT JOIN (
    SELECT title, editor AS main_editor FROM timed WHERE NOT is_anonymous GROUP BY title, editor
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, editor) = 1
) USING (title)
