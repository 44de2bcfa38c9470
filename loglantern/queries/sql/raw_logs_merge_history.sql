WITH stored AS (
    SELECT event_time, level, service, path, status, latency_ms, msg,
           user_id, host, ip, request_id, session_id
    FROM stored_logs
), added AS (
    SELECT event_time, level, service, path, status, latency_ms, msg,
           user_id, host, ip, request_id, session_id
    FROM history_logs
    EXCEPT SELECT * FROM stored
)
SELECT event_time::DATE AS log_date, service, count(*) FILTER (NOT is_new) AS stored_rows,
       count(*) FILTER (is_new) AS added_rows, count(*) AS total_rows
FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM added)
GROUP BY ALL
