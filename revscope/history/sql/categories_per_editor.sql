SELECT editor, count(DISTINCT category) AS n_categories, n_categories <= 3 AS is_focused
FROM revision_categories GROUP BY editor
