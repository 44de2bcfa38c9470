SELECT * FROM stored_logs WHERE status >= 500 OR latency_ms > 2000
