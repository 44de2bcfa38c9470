SELECT 'levels' AS panel, level AS label, NULL::TIMESTAMP AS point_time, count(*)::DOUBLE AS amount
FROM stored_logs
GROUP BY level
UNION ALL SELECT 'service_volume', service, NULL, sum(events) FROM stored_metrics GROUP BY service
UNION ALL SELECT 'service_errors', service, NULL, sum(errors) FROM stored_metrics GROUP BY service
UNION ALL SELECT 'latency_series', service, window_start, latency_ms FROM stored_metrics
UNION ALL SELECT 'volume_series', service, window_start, events FROM stored_metrics
UNION ALL SELECT 'latest_errors', service, max(window_start), arg_max(errors, (window_start, errors))
          FROM stored_metrics GROUP BY service
