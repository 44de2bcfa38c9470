SELECT service, hour(event_time)::INTEGER AS hour, count(*) AS count FROM history_logs GROUP BY ALL
