SELECT m.window_start, m.service, m.events AS raw_rows, m.alerts AS alert_rows,
       w.events, w.errors, w.latency_ms
FROM source_minutes m
LEFT JOIN written_minutes w
  ON w.source = m.source AND w.window_start = m.window_start
 AND w.service IS NOT DISTINCT FROM m.service
WHERE m.source = 'live'
