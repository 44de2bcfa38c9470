SELECT window_start, service, events AS raw_rows, alerts AS alert_rows, events, errors, latency_ms
FROM source_minutes
WHERE source = 'history'
