SELECT topic_partition, record_offset, event_time, service, team, latency_ms, request_id, host
FROM live_logs JOIN service_catalog USING (service)
WHERE critical AND latency_ms > 2000
