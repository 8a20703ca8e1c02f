SELECT title, count(*) AS n_edits FROM edits GROUP BY title ORDER BY n_edits DESC, title LIMIT 20
