SELECT a.record_id AS anonymous_record_id, r.record_id AS followup_record_id, a.title,
       r.editor AS followup_editor, date_diff('second', a.edited_at, r.edited_at) AS seconds_later
FROM edits AS a JOIN edits AS r ON a.title = r.title
WHERE a.is_anonymous AND NOT r.is_anonymous AND seconds_later BETWEEN 1 AND 600
