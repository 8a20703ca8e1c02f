SELECT topic, window_start, count(DISTINCT record_id) AS n_edits
FROM (
    SELECT topic, record_id, day - unnest(range(7))::INTEGER AS window_start
    FROM edits JOIN terms ON contains(category_line, needle)
    WHERE day IS NOT NULL
)
GROUP BY topic, window_start
