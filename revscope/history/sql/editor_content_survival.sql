WITH versions AS (
    SELECT title, editor, kind, names, count(*) OVER (PARTITION BY title, kind) AS latest,
           row_number() OVER (PARTITION BY title, kind ORDER BY edited_at, revision_id) AS place
    FROM timed UNPIVOT (names FOR kind IN (
        categories, images, main_links, talk_links, user_links, user_talk_links, other_links, external_links, templates
    ))
), items AS (
    SELECT kind, arg_min(editor, place) AS editor, max(place) = latest AS is_current,
           latest - min(place) AS chances, count(DISTINCT place) - 1 AS kept
    FROM (SELECT *, unnest(names) AS name FROM versions) WHERE name <> ''
    GROUP BY title, kind, name, latest
)
SELECT editor, kind, count(*) AS n_items, count(*) FILTER (is_current) AS n_current,
       sum(chances)::BIGINT AS n_chances, sum(kept)::BIGINT AS n_kept, n_kept / nullif(n_chances, 0) AS survival
FROM items GROUP BY editor, kind
