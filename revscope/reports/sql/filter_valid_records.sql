SELECT record_id, record_text FROM log_records WHERE is_valid
