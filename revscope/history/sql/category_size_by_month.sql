WITH known AS (SELECT * FROM timed WHERE categories IS NOT NULL),
states AS (
    SELECT m.month, known.month = m.month AS was_edited, category_set
    FROM (SELECT DISTINCT month FROM known) AS m JOIN known ON known.month <= m.month
    QUALIFY row_number() OVER (PARTITION BY m.month, title ORDER BY edited_at DESC, revision_id DESC) = 1
)
SELECT category, month, count(*) AS n_articles, count(*) FILTER (was_edited) AS n_edited
FROM (SELECT month, was_edited, unnest(category_set) AS category FROM states)
GROUP BY category, month
