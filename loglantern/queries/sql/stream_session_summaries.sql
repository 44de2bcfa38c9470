WITH marked AS (
    SELECT *, (event_time > lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time)
                            + INTERVAL 30 MINUTE) IS TRUE AS opens
    FROM live_logs
    WHERE session_id <> ''
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY session_id ORDER BY event_time) AS stretch
    FROM marked
)
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS logs,
       count(*) FILTER (status >= 500) AS errors, max(latency_ms) AS max_latency_ms
FROM numbered
GROUP BY session_id, stretch
HAVING ended_at + INTERVAL 35 MINUTE
       <= (SELECT date_trunc('millisecond', max(event_time)) FROM marked)
