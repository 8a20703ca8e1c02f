SELECT day, editor, count(*) AS n_edits FROM edits GROUP BY day, editor
