SELECT category, row_number() OVER (PARTITION BY category ORDER BY n_edits DESC, editor)::INTEGER AS rank,
       editor, n_edits, share
FROM (
    SELECT category, editor, is_anonymous, count(*) AS n_edits,
           count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
    FROM timed_categories GROUP BY category, editor, is_anonymous
)
WHERE NOT is_anonymous
QUALIFY rank <= 3
