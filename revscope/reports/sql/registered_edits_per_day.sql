SELECT day, count(*) AS n_edits FROM edits WHERE NOT is_anonymous GROUP BY day
