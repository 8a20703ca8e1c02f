SELECT title, revision_id, edited_at, editor, categories, text_size
FROM edits WHERE edited_at IS NOT NULL AND revision_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, revision_id DESC, record_id DESC) = 1
