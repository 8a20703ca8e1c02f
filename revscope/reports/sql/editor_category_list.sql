SELECT editor, string_agg(DISTINCT category, ' ' ORDER BY category) AS category_list
FROM edit_categories GROUP BY editor
