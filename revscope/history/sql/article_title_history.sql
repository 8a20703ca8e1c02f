WITH steps AS (
    SELECT revision_id, article_id, edited_at, title, lag(title) OVER page AS old_title
    FROM timed WHERE article_id IS NOT NULL
    WINDOW page AS (PARTITION BY article_id ORDER BY edited_at, revision_id)
),
spells AS (
    SELECT *, count(*) FILTER (title <> old_title) OVER page AS spell
    FROM steps WINDOW page AS (PARTITION BY article_id ORDER BY edited_at, revision_id)
)
SELECT revision_id, article_id, edited_at AS renamed_at, old_title, title AS new_title,
       (SELECT count(*) FROM spells AS s WHERE s.article_id = r.article_id AND s.spell = r.spell - 1)
           AS n_edits_before
FROM spells AS r WHERE title <> old_title
