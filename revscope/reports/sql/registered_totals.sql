SELECT count(DISTINCT editor) AS n_editors, count(*) AS n_edits FROM edits WHERE NOT is_anonymous
