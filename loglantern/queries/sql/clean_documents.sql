SELECT * EXCLUDE (_id) FROM history_records
