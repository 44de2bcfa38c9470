WITH marked AS (
    SELECT *, (event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, id)
                            + INTERVAL 30 MINUTE) IS TRUE AS opens
    FROM stored_logs
    WHERE user_id <> ''
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY event_time, id) AS visit
    FROM marked
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS logs,
       count(DISTINCT nullif(request_id, '')) AS requests,
       count(*) FILTER (status >= 500) AS errors,
       last((status >= 500) IS TRUE ORDER BY event_time, id) AS ended_on_error
FROM numbered
GROUP BY user_id, visit
