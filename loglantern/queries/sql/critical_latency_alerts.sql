SELECT id AS log_id, event_time, service, team, latency_ms, request_id, host
FROM stored_logs JOIN service_catalog USING (service)
WHERE critical AND latency_ms > 2000
