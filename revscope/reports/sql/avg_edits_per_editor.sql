SELECT avg(n) AS avg_edits FROM (SELECT count(*) AS n FROM edits WHERE NOT is_anonymous GROUP BY editor)
