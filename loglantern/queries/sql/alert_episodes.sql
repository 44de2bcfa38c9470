WITH marked AS (
    SELECT *, (event_time > lag(event_time) OVER (PARTITION BY service ORDER BY event_time, id)
                            + INTERVAL 5 MINUTE) IS TRUE AS opens
    FROM alerting_logs
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY service ORDER BY event_time, id) AS episode
    FROM marked
)
SELECT service, min(event_time) AS started_at, max(event_time) AS ended_at,
       first(id ORDER BY event_time, id) AS first_log_id, count(*) AS alerts,
       count(*) FILTER (status >= 500) AS errors, count(DISTINCT nullif(host, '')) AS hosts
FROM numbered
GROUP BY service, episode
