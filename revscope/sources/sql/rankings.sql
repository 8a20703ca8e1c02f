-- The usable lines of both outside rankings.
SELECT kind, fields[2] AS name, fields[count_at] AS external_count,
       CASE WHEN regexp_full_match(translate(external_count, ' ,', ''), '[0-9]{1,18}')
            THEN translate(external_count, ' ,', '')::BIGINT END AS n_external
FROM (
    SELECT 'article' AS kind, 5 AS count_at, string_split(rtrim(line_text, ';'), ';') AS fields
    FROM article_ranking
    UNION ALL
    SELECT 'editor', 3, string_split(rtrim(line_text, ';'), ';') FROM editor_ranking
)
WHERE len(fields) >= count_at
