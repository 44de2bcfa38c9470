WITH requests AS (
    SELECT request_id, count(*) AS logs, count(*) FILTER (status >= 500) AS errors,
           min(event_time) AS started_at, max(event_time) AS ended_at,
           list(service ORDER BY event_time, id) AS service_path,
           last(service ORDER BY event_time, id) FILTER (status >= 500) AS last_failed_service,
           max(latency_ms) AS max_latency_ms
    FROM stored_logs
    WHERE request_id <> ''
    GROUP BY request_id
)
SELECT * REPLACE (
    coalesce(array_to_string(
        list_filter(service_path, lambda name, place: list_position(service_path, name) = place),
        '>'), '') AS service_path
)
FROM requests
