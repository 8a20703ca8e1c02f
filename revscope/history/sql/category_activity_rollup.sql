SELECT ['category_year', 'category', 'year', 'total'][grouping(category, year) + 1] AS level, category, year,
       count(DISTINCT revision_id) AS n_edits, count(DISTINCT editor) AS n_editors,
       count(DISTINCT title) AS n_articles
FROM timed_categories
GROUP BY CUBE (category, year) HAVING count(*) > 0
