SELECT category, count(DISTINCT title) AS n_articles
FROM edit_categories
WHERE title IN (SELECT title FROM edits GROUP BY title ORDER BY count(*) DESC, title LIMIT 20)
GROUP BY category
