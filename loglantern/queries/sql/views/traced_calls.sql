SELECT request_id, status, latency_ms, service AS callee,
       lag(service) OVER (PARTITION BY request_id ORDER BY event_time, id) AS caller
FROM stored_logs
WHERE request_id <> '' AND service IS NOT NULL
QUALIFY caller <> callee
