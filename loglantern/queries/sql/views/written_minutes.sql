SELECT * FROM source_minutes
WHERE source = 'history'
   OR window_end + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM live_logs)
