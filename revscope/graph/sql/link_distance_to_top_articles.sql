WITH RECURSIVE links AS (SELECT title AS source, unnest(link_set) AS target FROM latest),
reached(title, distance, nearest_top) USING KEY (title) AS (
    (SELECT title, 0, title FROM timed GROUP BY title ORDER BY count(*) DESC, title LIMIT 20)
    UNION ALL
    SELECT source, min(distance) + 1, min(nearest_top)
    FROM reached JOIN links ON target = title
    WHERE source NOT IN (SELECT title FROM recurring.reached)
    GROUP BY source
)
SELECT title, distance, nearest_top FROM latest LEFT JOIN reached USING (title)
