SELECT kind, name, min(edited_at) AS first_seen, count(DISTINCT title) AS n_articles_ever,
       count(DISTINCT title) FILTER (is_latest) AS n_articles_now, count(*) FILTER (is_latest) AS n_uses_now
FROM (
    SELECT *, revision_id IN (SELECT revision_id FROM latest) AS is_latest
    FROM (
        SELECT 'template' AS kind, unnest(templates) AS name, revision_id, title, edited_at FROM timed
        UNION ALL
        SELECT 'image', unnest(images), revision_id, title, edited_at FROM timed
    )
)
WHERE name <> ''
GROUP BY kind, name
