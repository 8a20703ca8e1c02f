SELECT avg((n <= 3)::INTEGER) AS share_focused, 1 - share_focused AS share_broad
FROM (SELECT count(DISTINCT category) AS n FROM edit_categories GROUP BY editor)
