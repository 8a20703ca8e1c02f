SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, count(DISTINCT editor) AS n_active,
       cohort_size, n_active / cohort_size AS retention
FROM timed
JOIN (
    SELECT editor, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM timed WHERE NOT is_anonymous GROUP BY editor
) USING (editor)
GROUP BY cohort, month, cohort_size
