-- One row per non-empty category name on any stored row.
SELECT * FROM (SELECT title, editor, unnest(categories) AS category FROM revisions) WHERE category <> ''
