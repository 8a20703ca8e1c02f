-- One row per name on the category line of an edit.
SELECT record_id, title, editor, is_anonymous, unnest(categories) AS category FROM edits
