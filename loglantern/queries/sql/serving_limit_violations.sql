WITH checks AS (
    SELECT source, record_key, unnest([
        {column_name: 'level', measured: length(level), allowed: 20::BIGINT},
        {column_name: 'ip', measured: length(ip), allowed: 50},
        {column_name: 'service', measured: length(service), allowed: 100},
        {column_name: 'user_id', measured: length(user_id), allowed: 100},
        {column_name: 'host', measured: length(host), allowed: 100},
        {column_name: 'request_id', measured: length(request_id), allowed: 100},
        {column_name: 'session_id', measured: length(session_id), allowed: 100},
        {column_name: 'latency_ms', measured: latency_ms, allowed: 2147483647},
        {column_name: 'latency_ms', measured: latency_ms, allowed: -2147483648}
    ], recursive := true)
    FROM source_logs
)
SELECT * FROM checks WHERE if(allowed > 0, measured > allowed, measured < allowed)
