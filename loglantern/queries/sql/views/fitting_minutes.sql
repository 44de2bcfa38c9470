SELECT source, date_trunc('minute', event_time) AS window_start, service,
       source = 'history' OR date_trunc('minute', event_time) + INTERVAL 6 MINUTE
           <= (SELECT max(event_time) FROM fitting_logs WHERE source = 'live') AS closed,
       count(*) AS events,
       count(*) FILTER (status >= 500) AS errors,
       avg(latency_ms) AS latency_ms,
       count(*) FILTER (status >= 500 OR latency_ms > 2000) AS alerts
FROM fitting_logs
GROUP BY ALL
