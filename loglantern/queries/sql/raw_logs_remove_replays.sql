SELECT min(id) AS id, event_time, service, request_id, count(*) AS copies
FROM stored_logs
GROUP BY event_time, level, service, path, status, latency_ms, msg,
         user_id, host, ip, request_id, session_id
