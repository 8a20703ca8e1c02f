WITH RECURSIVE links AS (
    SELECT source, target, count(*) OVER (PARTITION BY source) AS n_out
    FROM (SELECT title AS source, unnest(link_set) AS target FROM latest)
    WHERE source <> target AND target IN (SELECT title FROM latest)
),
scores AS (
    SELECT 0 AS iteration, title, 1 / count(*) OVER () AS score FROM latest
    UNION ALL
    SELECT iteration + 1, title,
           0.15 / count(*) OVER () + 0.85 * (
               coalesce(received, 0)
               + sum(CASE WHEN title IN (SELECT source FROM links) THEN 0 ELSE score END) OVER () / count(*) OVER ()
           )
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score / n_out) AS received FROM scores JOIN links ON source = title GROUP BY target
    ) ON target = title
    WHERE iteration < 20
)
SELECT title, score, n_edits
FROM scores JOIN (SELECT title, count(*) AS n_edits FROM timed GROUP BY title) USING (title)
WHERE iteration = 20
