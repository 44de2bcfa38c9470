WITH minutes AS (
    SELECT service, date_trunc('minute', event_time) AS minute, count(*) AS events,
           count(*) FILTER (status >= 500) AS errors, avg(latency_ms) AS latency_ms
    FROM source_logs
    WHERE date_trunc('minute', event_time) BETWEEN '2025-03-01 06:00:00' AND '2025-03-11 01:30:00'
    GROUP BY ALL
)
SELECT 'levels' AS panel, level AS label, NULL::TIMESTAMP AS point_time, count(*)::DOUBLE AS amount
FROM source_logs
WHERE event_time BETWEEN '2025-03-01 06:00:00' AND '2025-03-11 01:30:00'
GROUP BY level
UNION ALL SELECT 'service_volume', service, NULL, sum(events) FROM minutes GROUP BY service
UNION ALL SELECT 'service_errors', service, NULL, sum(errors) FROM minutes GROUP BY service
UNION ALL SELECT 'latency_series', service, minute, latency_ms FROM minutes
UNION ALL SELECT 'volume_series', service, minute, events FROM minutes
UNION ALL SELECT 'latest_errors', service, max(minute), arg_max(errors, minute)
          FROM minutes GROUP BY service
