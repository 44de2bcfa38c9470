SELECT * EXCLUDE (broker_time, value, body) FROM live_records
