SELECT title, day, n_edits, n_editors, n_before / 28 AS baseline
FROM (
    SELECT title, day, count(*) AS n_edits, count(DISTINCT editor) AS n_editors,
           coalesce(sum(count(*)) OVER (
               PARTITION BY title ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0) AS n_before
    FROM timed GROUP BY title, day
)
WHERE n_edits >= 10 AND 28 * n_edits > 5 * n_before
