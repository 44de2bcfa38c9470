WITH reports AS (
    SELECT *, date_trunc('minute', window_start) AS minute, window_start::DATE AS day
    FROM stored_metrics
), grid AS (
    SELECT service, day,
           unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
    FROM reports
    GROUP BY service, day
), minutes AS (
    SELECT g.service, g.day, g.minute, count(id) = 0 AS filled,
           coalesce(sum(events), 0)::BIGINT AS events, coalesce(sum(errors), 0)::BIGINT AS errors,
           last(latency_ms ORDER BY id) FILTER (latency_ms IS NOT NULL) AS latency_ms
    FROM grid g
    LEFT JOIN reports r ON r.service IS NOT DISTINCT FROM g.service AND r.minute = g.minute
    GROUP BY ALL
)
SELECT service, minute AS window_start, filled, events, errors,
       last_value(latency_ms IGNORE NULLS) OVER (PARTITION BY service, day ORDER BY minute)
           AS last_latency_ms
FROM minutes
