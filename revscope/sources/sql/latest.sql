-- The last timed revision of each title.
SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, revision_id DESC) = 1
