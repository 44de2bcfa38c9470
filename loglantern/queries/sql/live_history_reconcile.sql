WITH found AS (
    SELECT event_time, service, list(DISTINCT source) AS sources
    FROM source_logs
    GROUP BY event_time, level, service, path, status, latency_ms, msg,
             user_id, host, ip, request_id, session_id
)
SELECT date_trunc('hour', event_time) AS hour_start, service,
       count(*) FILTER (len(sources) = 2) AS in_both,
       count(*) FILTER (sources = ['live']) AS live_only,
       count(*) FILTER (sources = ['history']) AS history_only
FROM found
GROUP BY ALL
