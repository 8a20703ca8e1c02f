SELECT record_id, CASE WHEN is_anonymous THEN 'anonymous' ELSE 'registered' END AS editor_kind, record_text
FROM edits WHERE contains(category_line, 'politic')
