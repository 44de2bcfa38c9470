WITH spread AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS window_start
    FROM live_logs
), windows AS (
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, service,
           count(*) AS events, count(*) FILTER (status >= 500) AS errors
    FROM spread
    GROUP BY ALL
)
SELECT *, errors / events AS error_rate
FROM windows
WHERE errors * 20 > events
  AND window_end + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM live_logs)
