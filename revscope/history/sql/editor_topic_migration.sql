WITH favourites AS (
    SELECT editor, year, topic FROM timed_categories JOIN terms ON contains(category, needle)
    GROUP BY editor, year, topic
    QUALIFY row_number() OVER (PARTITION BY editor, year ORDER BY count(DISTINCT revision_id) DESC, topic) = 1
), active AS (
    SELECT DISTINCT editor, year, topic FROM timed LEFT JOIN favourites USING (editor, year) WHERE NOT is_anonymous
), moves AS (
    SELECT coalesce(b.year, a.year + 1) AS year,
           CASE WHEN a.editor IS NULL THEN 'arrived' WHEN b.editor IS NULL THEN 'left' ELSE 'continued' END AS flow,
           a.topic AS from_topic, b.topic AS to_topic
    FROM active a FULL JOIN active b ON a.editor = b.editor AND a.year + 1 = b.year
)
SELECT year, flow, from_topic, to_topic, count(*) AS n_editors,
       count(*) / sum(count(*)) OVER (PARTITION BY year, from_topic) AS share
FROM moves WHERE year IN (SELECT year FROM active INTERSECT SELECT year + 1 FROM active)
GROUP BY year, flow, from_topic, to_topic
