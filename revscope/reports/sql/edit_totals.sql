SELECT count(*) FILTER (is_anonymous) AS n_anonymous, count(*) AS n_edits FROM edits
