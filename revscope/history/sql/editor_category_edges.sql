SELECT editor, category, count(*) AS n_edits, min(edited_at)::DATE AS first_day, max(edited_at)::DATE AS last_day
FROM (SELECT editor, edited_at, unnest(list_distinct(categories)) AS category FROM revisions)
WHERE category <> ''
GROUP BY editor, category
