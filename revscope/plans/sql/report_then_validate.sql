SELECT kind, name, n_edits, external_count
FROM (
    (SELECT 'article' AS kind, title AS name, count(*) AS n_edits
     FROM edits GROUP BY title ORDER BY n_edits DESC, title LIMIT 20)
    UNION ALL
    (SELECT 'editor', editor, count(*) AS n_edits
     FROM edits WHERE NOT is_anonymous GROUP BY editor ORDER BY n_edits DESC, editor LIMIT 20)
)
JOIN rankings USING (kind, name)
