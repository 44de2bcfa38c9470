SELECT * FROM timed_records WHERE event_time IS NOT NULL
