SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
       service, count(*) AS events, count(*) FILTER (status >= 500) AS errors
FROM stored_logs
GROUP BY ALL
