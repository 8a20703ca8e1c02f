-- The well-formed lines of both saved reports.
SELECT kind, line_text[2:length(line_text) - length(tail) - 1] AS name, rtrim(tail, ')')::BIGINT AS n_edits
FROM (
    SELECT *, split_part(line_text, ',', -1) AS tail
    FROM (
        SELECT 'article' AS kind, line_text FROM saved_article_counts
        UNION ALL
        SELECT 'editor', line_text FROM saved_editor_counts
    )
)
WHERE starts_with(line_text, '(') AND regexp_full_match(tail, '[0-9]{1,18}\)')
