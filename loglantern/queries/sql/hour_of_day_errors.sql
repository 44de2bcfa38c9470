SELECT service, hour(event_time)::INTEGER AS hour, count(*) AS errors
FROM history_logs
WHERE level = 'ERROR'
GROUP BY ALL
