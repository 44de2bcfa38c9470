WITH windows AS (
    SELECT rule_id, l.service, metric, threshold, channel,
           time_bucket(to_minutes(window_minutes), event_time, TIMESTAMP '1970-01-01')
               AS window_start,
           CASE any_value(metric)
                WHEN 'events' THEN count(*)::DOUBLE
                WHEN 'error_rate' THEN count(*) FILTER (status >= 500) / count(*)
                WHEN 'mean_latency_ms' THEN avg(latency_ms)
                WHEN 'max_latency_ms' THEN max(latency_ms) END AS measured
    FROM stored_logs l
    JOIN alert_rules r ON r.service IS NULL OR r.service = l.service
    WHERE enabled AND window_minutes > 0 AND NOT isnan(threshold)
    GROUP BY ALL
)
SELECT rule_id, service, window_start, metric, measured, channel
FROM windows
WHERE measured > threshold
