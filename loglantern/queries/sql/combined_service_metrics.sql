SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, service,
       count(*) AS events, count(*) FILTER (status >= 500) AS errors, avg(latency_ms) AS latency_ms,
       count(*) FILTER (source = 'live') AS live_events
FROM source_logs
GROUP BY ALL
