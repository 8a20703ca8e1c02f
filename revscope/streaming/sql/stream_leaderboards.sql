SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, name)::INTEGER AS rank,
       name, count(*) AS n_edits
FROM (
    SELECT 'article' AS kind, title AS name FROM edits
    UNION ALL
    SELECT 'editor', editor FROM edits WHERE NOT is_anonymous
)
GROUP BY kind, name
QUALIFY rank <= 20
