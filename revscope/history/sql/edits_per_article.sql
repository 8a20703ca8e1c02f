SELECT title, count(*) AS n_edits,
       count(*) FILTER (starts_with(editor, 'ip:')) AS n_anonymous,
       n_edits - n_anonymous AS n_registered
FROM revisions GROUP BY title
