SELECT (SELECT count(*) FROM revision_log) AS n_records,
       count(*) AS n_edits,
       count(*) FILTER (is_anonymous) AS n_anonymous,
       count(DISTINCT title) AS n_articles,
       count(DISTINCT editor) FILTER (NOT is_anonymous) AS n_registered_editors,
       count(DISTINCT editor) FILTER (len(categories) > 0) AS n_categorized_editors,
       (SELECT count(DISTINCT category) FROM edit_categories) AS n_categories
FROM edits
