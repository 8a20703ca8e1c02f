SELECT editor, count(*) AS n_edits
FROM edits WHERE NOT is_anonymous GROUP BY editor ORDER BY n_edits DESC, editor LIMIT 20
