SELECT title, n_edits, n_external, n_edits - n_external AS difference,
       CASE WHEN n_external IS NULL THEN 'only_computed'
            WHEN n_edits IS NULL THEN 'only_external'
            WHEN n_edits = n_external THEN 'equal'
            ELSE 'different' END AS status
FROM (SELECT title, count(*) AS n_edits FROM edits GROUP BY title)
FULL JOIN (
    SELECT replace(name, ' ', '_') AS title, max(n_external) AS n_external
    FROM rankings WHERE kind = 'article' AND n_external IS NOT NULL GROUP BY 1
) USING (title)
