WITH shown AS (
    SELECT * FROM fitting_minutes
    WHERE closed AND window_start BETWEEN '2025-03-01 06:00:00' AND '2025-03-11 02:00:00'
)
SELECT 'levels' AS panel, level AS label, NULL::TIMESTAMP AS point_time, count(*)::DOUBLE AS amount
FROM fitting_logs
WHERE event_time BETWEEN '2025-03-01 06:00:00' AND '2025-03-11 02:00:00'
GROUP BY level
UNION ALL SELECT 'service_volume', service, NULL, sum(events) FROM shown GROUP BY service
UNION ALL SELECT 'service_errors', service, NULL, sum(errors) FROM shown GROUP BY service
UNION ALL SELECT 'latency_series', service, window_start, latency_ms FROM shown
UNION ALL SELECT 'volume_series', service, window_start, events FROM shown
UNION ALL SELECT 'latest_errors', service, max(window_start), arg_max(errors, (window_start, errors))
          FROM shown GROUP BY service
