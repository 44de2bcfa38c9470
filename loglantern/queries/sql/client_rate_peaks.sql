WITH loads AS (
    SELECT ip, event_time,
           count(*) OVER (PARTITION BY ip ORDER BY epoch_us(event_time)
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM stored_logs
    WHERE ip <> ''
)
SELECT ip, count(*) AS logs, max(recent) AS peak_logs,
       first(event_time ORDER BY recent DESC, event_time) AS peak_at
FROM loads
GROUP BY ip
