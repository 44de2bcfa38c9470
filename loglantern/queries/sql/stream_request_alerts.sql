SELECT event_time, TIMESTAMP '2025-03-11 03:00:00' AS alert_time,
       service, status, msg, request_id, host
FROM live_logs
WHERE status >= 500 OR latency_ms > 2000
