WITH members AS (
    SELECT title, category, count(*) OVER (PARTITION BY category) AS n
    FROM (SELECT DISTINCT title, category FROM revision_categories)
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_articles,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.title = b.title AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n HAVING count(*) >= 2
