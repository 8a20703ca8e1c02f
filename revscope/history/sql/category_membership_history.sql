WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY edited_at, revision_id) AS place
    FROM timed WHERE categories IS NOT NULL
),
spells AS (
    SELECT title, category, min(place) AS first_place, max(place) AS last_place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY title, category ORDER BY place) AS spell
        FROM (SELECT title, place, unnest(category_set) AS category FROM numbered)
    )
    GROUP BY title, category, spell
)
SELECT s.title, category, added.revision_id AS added_revision_id, added.edited_at AS valid_from,
       added.editor AS added_by, removed.edited_at AS valid_to, removed.editor AS removed_by
FROM spells AS s
JOIN numbered AS added ON added.title = s.title AND added.place = first_place
LEFT JOIN numbered AS removed ON removed.title = s.title AND removed.place = last_place + 1
