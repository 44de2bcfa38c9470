SELECT m.service, sum(m.events)::BIGINT AS raw_rows, sum(m.alerts)::BIGINT AS alert_rows,
       count(w.events) AS metric_rows,
       coalesce(sum(w.events), 0)::BIGINT AS total_events,
       coalesce(sum(w.errors), 0)::BIGINT AS total_errors
FROM source_minutes m
LEFT JOIN written_minutes w
  ON w.source = m.source AND w.window_start = m.window_start
 AND w.service IS NOT DISTINCT FROM m.service
GROUP BY m.service
