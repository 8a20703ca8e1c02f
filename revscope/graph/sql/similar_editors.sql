WITH members AS (
    SELECT editor, title, count(*) OVER (PARTITION BY editor) AS size
    FROM (SELECT DISTINCT editor, title FROM revisions WHERE NOT starts_with(editor, 'ip:'))
    QUALIFY size >= 5
)
SELECT a.editor AS editor_a, b.editor AS editor_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.title = b.title AND a.editor < b.editor
GROUP BY a.editor, b.editor, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
