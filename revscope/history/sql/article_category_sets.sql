SELECT title,
       list_sort(list_distinct([c FOR c IN flatten(list(coalesce(categories, []))) IF c <> ''])) AS categories,
       row_number() OVER (ORDER BY count(*) DESC, title) <= 20 AS is_top
FROM revisions GROUP BY title
