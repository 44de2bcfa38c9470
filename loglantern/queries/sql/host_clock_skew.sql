SELECT host, count(*) AS logs,
       count(*) FILTER (event_time >= broker_time + INTERVAL 30 SECOND) AS logs_ahead,
       count(*) FILTER (event_time <= broker_time - INTERVAL 30 SECOND) AS logs_behind,
       max(epoch_us(event_time) - epoch_us(broker_time)) / 1e6 AS max_lead_seconds,
       CASE WHEN logs < 5 THEN 'unknown'
            WHEN logs_ahead > logs / 2 THEN 'ahead'
            WHEN logs_behind > logs / 2 THEN 'behind'
            ELSE 'in_step' END AS clock
FROM live_logs
WHERE host <> ''
GROUP BY host
