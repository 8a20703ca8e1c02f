SELECT editor, count(*) AS n_edits, count(DISTINCT title) AS n_articles, count(DISTINCT day) AS n_days,
       min(day) AS first_day, max(day) AS last_day, any_value(longest_streak) AS longest_streak,
       count(*) FILTER (is_minor) / count(*) AS minor_share, any_value(category) AS main_category
FROM timed
JOIN (
    SELECT editor, max(n) AS longest_streak
    FROM (
        SELECT editor, count(DISTINCT day) AS n
        FROM (SELECT editor, day, dense_rank() OVER (PARTITION BY editor ORDER BY day)::INTEGER AS place FROM timed)
        GROUP BY editor, day - place
    )
    GROUP BY editor
) USING (editor)
LEFT JOIN (
    SELECT editor, category FROM timed_categories GROUP BY editor, category
    QUALIFY row_number() OVER (PARTITION BY editor ORDER BY count(*) DESC, category) = 1
) USING (editor)
WHERE NOT is_anonymous
GROUP BY editor
