SELECT event_time, level, service, path, status, latency_ms, msg,
       user_id, host, ip, request_id, session_id
FROM history_logs
