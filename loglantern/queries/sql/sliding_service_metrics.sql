WITH spread AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM stored_logs
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, service,
       count(*) AS events, count(*) FILTER (status >= 500) AS errors, avg(latency_ms) AS latency_ms
FROM spread
GROUP BY ALL
