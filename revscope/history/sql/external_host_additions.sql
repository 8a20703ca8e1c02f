WITH numbered AS (
    SELECT title, editor, is_anonymous, external_links,
           row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, revision_id DESC) AS age
    FROM timed WHERE external_links IS NOT NULL
),
hosts AS (
    SELECT DISTINCT title, editor, is_anonymous, age, host
    FROM (
        SELECT *,
               translate(link, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
               regexp_extract(regexp_replace(lowered, '^https?://', ''), '^[^/:?#]*') AS authority,
               regexp_replace(authority, '^www\.', '') AS host
        FROM (SELECT *, unnest(external_links) AS link FROM numbered)
    )
    WHERE host <> ''
)
SELECT host, count(*) FILTER (added) AS n_additions, count(*) FILTER (added AND is_anonymous) AS n_anonymous,
       count(DISTINCT editor) FILTER (added) AS n_editors, count(DISTINCT title) FILTER (added) AS n_articles,
       count(*) FILTER (age = 1) AS n_current
FROM (SELECT *, lead(age) OVER (PARTITION BY title, host ORDER BY age) IS DISTINCT FROM age + 1 AS added FROM hosts)
GROUP BY host
