SELECT category
FROM (SELECT DISTINCT title, category FROM edit_categories)
WHERE title IN (SELECT title FROM edits GROUP BY title ORDER BY count(*) DESC, title LIMIT 20)
