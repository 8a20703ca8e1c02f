SELECT article_id, revision_id, title, ts_text, day, editor, editor_id, is_anonymous, category_line, categories
FROM edits WHERE is_anonymous
