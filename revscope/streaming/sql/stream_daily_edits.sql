SELECT day, count(*) AS n_edits, count(*) FILTER (NOT is_anonymous) AS n_registered,
       count(*) FILTER (contains(category_line, 'politic')) AS n_political,
       avg(is_anonymous::INTEGER) AS share_anonymous
FROM edits GROUP BY day
