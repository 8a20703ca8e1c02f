SELECT editor, count(*) AS n_edits, len(list_distinct(flatten(list(categories)))) AS n_categories,
       n_categories <= 3 AS is_focused
FROM edits GROUP BY editor HAVING n_categories > 0
