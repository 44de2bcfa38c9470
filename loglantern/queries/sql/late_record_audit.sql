WITH clocked AS (
    SELECT *, max(event_time) OVER (
        ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM live_logs
), judged AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(1 + grace_minutes) <= clock AS late
    FROM (SELECT *, unnest([0, 2, 5, 10, 30]) AS grace_minutes FROM clocked)
)
SELECT service, grace_minutes, count(*) AS logs, count(*) FILTER (late) AS late_logs,
       count(*) FILTER (late AND status >= 500) AS late_errors
FROM judged
GROUP BY ALL
