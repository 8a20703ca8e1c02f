SELECT day, editor
FROM edits
WHERE editor IN (
    SELECT editor FROM edits WHERE NOT is_anonymous GROUP BY editor ORDER BY count(*) DESC, editor LIMIT 20
)
