SELECT editor, count(*) AS n_edits, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM edits WHERE NOT is_anonymous GROUP BY editor
