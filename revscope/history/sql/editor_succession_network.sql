WITH handovers AS (
    SELECT previous_editor, next_editor, count(*) AS n_handovers, count(DISTINCT title) AS n_articles
    FROM (
        SELECT title, editor AS next_editor,
               lag(editor) OVER (PARTITION BY title ORDER BY edited_at, revision_id) AS previous_editor
        FROM timed
    )
    WHERE previous_editor <> next_editor
      AND NOT starts_with(previous_editor, 'ip:') AND NOT starts_with(next_editor, 'ip:')
    GROUP BY previous_editor, next_editor
)
SELECT *, EXISTS (
    SELECT 1 FROM handovers AS back
    WHERE back.previous_editor = h.next_editor AND back.next_editor = h.previous_editor
) AS is_mutual
FROM handovers AS h
