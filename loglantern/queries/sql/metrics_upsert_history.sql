WITH candidates AS (
    SELECT window_start, window_end, service, events, errors, latency_ms, false AS is_new
    FROM stored_metrics
    QUALIFY id = max(id) OVER (PARTITION BY window_start, service)
    UNION ALL
    SELECT window_start, window_end, service, events, errors, latency_ms, true
    FROM source_minutes
    WHERE source = 'history'
)
SELECT * EXCLUDE (is_new),
       CASE WHEN count(*) OVER same_key = 2 THEN 'updated'
            WHEN is_new THEN 'inserted' ELSE 'kept' END AS action
FROM candidates
WINDOW same_key AS (PARTITION BY window_start, service)
QUALIFY is_new = max(is_new) OVER same_key
