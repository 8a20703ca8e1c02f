SELECT editor, count(DISTINCT category) AS n_categories
FROM edit_categories GROUP BY editor HAVING n_categories <= 3
