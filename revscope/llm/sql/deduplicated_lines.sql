WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS line_id
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), sets AS (
    SELECT line_id, list_distinct(regexp_extract_all(
        translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')) AS words
    FROM lines
), words AS (
    SELECT line_id, len(words) AS n_words, unnest(words) AS word FROM sets
), removed AS (
    SELECT DISTINCT a.line_id, true AS is_removed
    FROM words a JOIN words b ON a.word = b.word AND b.line_id < a.line_id
    WHERE 5 * least(a.n_words, b.n_words) >= 4 * greatest(a.n_words, b.n_words)
    GROUP BY a.line_id, b.line_id, a.n_words, b.n_words
    HAVING 100 * count(*) >= 80 * (a.n_words + b.n_words - count(*))
)
SELECT doc_id, count(line) AS n_lines, count(is_removed) AS n_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (line_id) GROUP BY doc_id
