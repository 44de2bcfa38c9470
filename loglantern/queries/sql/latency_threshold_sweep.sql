SELECT service, threshold_ms, count(*) AS logs,
       count(*) FILTER (status >= 500 OR latency_ms > threshold_ms) AS alerts,
       count(*) FILTER (coalesce(status, 0) < 500 AND latency_ms > threshold_ms) AS latency_only
FROM (SELECT *, unnest([250, 500, 1000, 2000, 5000]) AS threshold_ms FROM raw_logs)
GROUP BY ALL
