SELECT category, count(DISTINCT editor) AS n_editors,
       count(DISTINCT editor) FILTER (NOT starts_with(editor, 'ip:')) AS n_registered
FROM revision_categories GROUP BY category
