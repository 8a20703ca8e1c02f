WITH RECURSIVE edges AS (SELECT DISTINCT editor, category FROM revision_categories),
labels(category, component) USING KEY (category) AS (
    SELECT DISTINCT category, category FROM edges
    UNION ALL
    SELECT category, min(offered)
    FROM (SELECT editor, min(component) AS offered FROM labels JOIN edges USING (category) GROUP BY editor)
    JOIN edges USING (editor)
    JOIN recurring.labels AS held USING (category)
    WHERE offered < held.component
    GROUP BY category
)
SELECT category, component, n_categories, n_editors
FROM labels
JOIN (
    SELECT component, count(DISTINCT category) AS n_categories, count(DISTINCT editor) AS n_editors
    FROM labels JOIN edges USING (category) GROUP BY component
) USING (component)
