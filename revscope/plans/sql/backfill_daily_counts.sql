SELECT day,
       count(*) FILTER (NOT is_new) AS edits_before,
       count(DISTINCT editor) FILTER (NOT is_new) AS editors_before,
       count(*) AS edits_after,
       count(DISTINCT editor) AS editors_after
FROM (
    SELECT day, editor, false AS is_new FROM timed
    UNION ALL
    SELECT edited_at::DATE, editor, true
    FROM edits ANTI JOIN revisions USING (revision_id)
    WHERE revision_id IS NOT NULL AND edited_at IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY revision_id)
)
GROUP BY day HAVING bool_or(is_new)
