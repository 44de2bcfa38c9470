SELECT window_start, window_end, service, events, errors, latency_ms
FROM source_minutes
WHERE source = 'live'
