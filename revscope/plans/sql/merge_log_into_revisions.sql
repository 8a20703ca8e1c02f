WITH changes AS (
    SELECT revision_id, title, edited_at, editor, categories, comment_text, text_size
    FROM edits WHERE revision_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY revision_id)
)
SELECT *, CASE WHEN revision_id IN (SELECT revision_id FROM revisions) THEN 'updated' ELSE 'inserted' END AS status
FROM changes
UNION ALL
SELECT DISTINCT revision_id, title, edited_at, editor, categories, comment_text, text_size, 'kept'
FROM revisions ANTI JOIN changes USING (revision_id)
