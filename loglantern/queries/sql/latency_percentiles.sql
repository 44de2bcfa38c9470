WITH hours AS (
    SELECT service, date_trunc('hour', event_time) AS hour_start, count(*) AS measured,
           list(latency_ms ORDER BY latency_ms) AS sorted
    FROM stored_logs
    WHERE latency_ms IS NOT NULL
    GROUP BY ALL
)
SELECT service, hour_start, measured,
       sorted[(50 * measured + 99) // 100] AS p50_ms,
       sorted[(95 * measured + 99) // 100] AS p95_ms,
       sorted[(99 * measured + 99) // 100] AS p99_ms,
       sorted[measured] AS max_ms
FROM hours
