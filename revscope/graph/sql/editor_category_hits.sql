WITH RECURSIVE edges AS (
    SELECT 'editor' AS kind, editor AS name, 'category' AS to_kind, category AS to_name FROM revision_categories
    UNION
    SELECT 'category', category, 'editor', editor FROM revision_categories
),
scores AS (
    SELECT DISTINCT 0 AS turn, kind, name, 1::DOUBLE AS score FROM edges WHERE kind = 'editor'
    UNION ALL
    SELECT turn + 1, to_kind, to_name, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN edges USING (kind, name)
    WHERE turn < 20
    GROUP BY turn, to_kind, to_name
)
SELECT kind, name, score FROM scores WHERE turn >= 19
