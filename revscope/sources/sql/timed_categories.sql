-- One row per timed revision and distinct category.
SELECT revision_id, title, editor, is_anonymous, edited_at, year, unnest(category_set) AS category FROM timed
