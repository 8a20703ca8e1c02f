SELECT '(' || title || ',' || count(*) || ')' AS line_text FROM edits GROUP BY title
