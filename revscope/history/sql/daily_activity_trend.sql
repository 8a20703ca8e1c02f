WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM timed
),
account_days AS (SELECT DISTINCT editor, day FROM timed WHERE NOT is_anonymous),
daily AS (
    SELECT day,
           (SELECT count(*) FROM timed WHERE timed.day = calendar.day) AS n_edits,
           (SELECT count(*) FROM (SELECT min(day) AS began FROM account_days GROUP BY editor)
            WHERE began = calendar.day) AS n_new_editors,
           (SELECT count(DISTINCT editor) FROM account_days AS a
            WHERE a.day BETWEEN calendar.day - 29 AND calendar.day) AS n_active_30d
    FROM calendar
)
SELECT day, n_edits,
       avg(n_edits) OVER (ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
       sum(n_edits) OVER (ORDER BY day)::BIGINT AS total_edits,
       n_new_editors, n_active_30d
FROM daily
