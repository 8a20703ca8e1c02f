SELECT title, list_sort(list_distinct(flatten(list(categories)))) AS categories
FROM edits GROUP BY title ORDER BY count(*) DESC, title LIMIT 20
