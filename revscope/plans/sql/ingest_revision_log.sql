SELECT * EXCLUDE (received_at, record_text, category_line) FROM edits
