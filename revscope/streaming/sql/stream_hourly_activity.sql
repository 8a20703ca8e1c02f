SELECT date_trunc('hour', edited_at) AS hour_start, count(*) AS n_edits,
       count(*) FILTER (is_anonymous) AS n_anonymous, count(*) FILTER (is_minor) AS n_minor
FROM edits WHERE received_at <= edited_at + INTERVAL 24 HOUR
GROUP BY hour_start
