SELECT DISTINCT ON (record_text) revision_id, title, edited_at, editor, categories, comment_text, text_size
FROM edits
