SELECT incident_id, i.service, count(id) AS logs, count(*) FILTER (status >= 500) AS errors,
       count(*) FILTER (latency_ms > 2000) AS slow_logs,
       count(DISTINCT nullif(user_id, '')) FILTER (status >= 500 OR latency_ms > 2000)
           AS affected_users,
       avg(latency_ms) AS mean_latency_ms
FROM reported_incidents i
LEFT JOIN stored_logs l
  ON l.service = i.service AND event_time >= started_at
 AND event_time < coalesce(ended_at, 'infinity')
GROUP BY ALL
