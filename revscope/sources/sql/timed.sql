-- Each stored revision that has a time, once.
SELECT DISTINCT ON (revision_id) *,
       edited_at::DATE AS day,
       date_trunc('month', edited_at)::DATE AS month,
       year(edited_at)::INTEGER AS year,
       starts_with(editor, 'ip:') AS is_anonymous,
       list_sort(list_distinct([name FOR name IN coalesce(categories, []) IF name <> ''])) AS category_set,
       list_sort(list_distinct([name FOR name IN coalesce(main_links, []) IF name <> ''])) AS link_set
FROM revisions
WHERE edited_at IS NOT NULL
