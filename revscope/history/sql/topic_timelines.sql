SELECT topic, day, count(DISTINCT revision_id) AS n_edits, count(DISTINCT editor) AS n_editors,
       count(DISTINCT title) AS n_articles, n_edits / any_value(n_of_day) AS share_of_day
FROM timed_categories
JOIN terms ON contains(category, needle)
JOIN (SELECT day, count(*) AS n_of_day FROM timed GROUP BY day) ON day = edited_at::DATE
GROUP BY topic, day
