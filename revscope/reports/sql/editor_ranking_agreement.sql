WITH ours AS (SELECT editor AS name, count(*) AS a FROM edits WHERE NOT is_anonymous GROUP BY editor),
theirs AS (
    SELECT name, max(n_external) AS b FROM rankings WHERE kind = 'editor' AND n_external IS NOT NULL GROUP BY name
),
ranked AS (
    SELECT a, b,
           rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2 AS x,
           rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2 AS y
    FROM ours JOIN theirs USING (name)
)
SELECT count(*) AS n_common,
       count(*) FILTER (a = b) AS n_equal,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(x, y) END AS spearman,
       (SELECT count(*)
        FROM (SELECT name FROM ours ORDER BY a DESC, name LIMIT 20)
        JOIN (SELECT name FROM theirs ORDER BY b DESC, name LIMIT 20) USING (name)) AS n_top_shared
FROM ranked
