WITH anonymous AS (
    SELECT editor, title, editor[4:] AS address, string_split(address, '.') AS octets,
           len([name FOR name IN category_set IF contains(name, 'politic')]) > 0 AS is_political,
           string_split(address, '::') AS halves,
           [CASE WHEN half = '' THEN [] ELSE string_split(half, ':') END FOR half IN halves] AS sides,
           CASE WHEN len(sides) = 1 THEN sides[1]
                WHEN len(sides) = 2 AND len(flatten(sides)) < 8
                THEN sides[1] || ['0' FOR zero IN range(8 - len(flatten(sides)))] || sides[2] END AS written,
           [regexp_replace(lower(part), '^0+(.)', '\1') FOR part IN written] AS parts
    FROM timed WHERE is_anonymous
), placed AS (
    SELECT editor, title, is_political, unnest(CASE
        WHEN len(octets) = 4 AND len([o FOR o IN octets IF try_cast(o AS UTINYINT)::VARCHAR = o]) = 4
        THEN [array_to_string(octets[:2], '.') || '/16', array_to_string(octets[:3], '.') || '/24']
        WHEN len(written) = 8 AND len([p FOR p IN written IF regexp_full_match(p, '[0-9a-fA-F]{1,4}')]) = 8
        THEN [array_to_string(parts[:3], ':') || '/48', array_to_string(parts[:4], ':') || '/64']
        ELSE ['unreadable'] END) AS block
    FROM anonymous
)
SELECT block, count(*) AS n_edits, count(DISTINCT editor) AS n_editors, count(DISTINCT title) AS n_articles,
       count(*) FILTER (is_political) AS n_political, first(title ORDER BY n_of_title DESC, title) AS top_title
FROM (SELECT *, count(*) OVER (PARTITION BY block, title) AS n_of_title FROM placed)
GROUP BY block
