WITH links AS (
    SELECT * FROM (SELECT title AS source, unnest(link_set) AS target FROM latest) WHERE source <> target
),
counted AS (
    SELECT title,
           (SELECT count(*) FROM links WHERE target = title) AS n_in,
           (SELECT count(*) FROM links WHERE source = title) AS n_out
    FROM (SELECT title FROM latest UNION SELECT target FROM links)
)
SELECT *, CASE WHEN title NOT IN (SELECT title FROM latest) THEN 'wanted'
               WHEN n_in = 0 THEN 'orphan'
               ELSE 'linked' END AS status
FROM counted
