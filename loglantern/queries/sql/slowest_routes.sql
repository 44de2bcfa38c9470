WITH routes AS (
    SELECT service,
           array_to_string([if(regexp_full_match(segment, '[0-9]+'), ':id', segment)
                            FOR segment IN string_split(split_part(path, '?', 1), '/')], '/')
               AS route,
           count(*) AS logs, count(*) FILTER (status >= 500) AS errors,
           sum(latency_ms) / count(*) AS mean_latency_ms
    FROM raw_logs
    WHERE path IS NOT NULL AND latency_ms IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY service ORDER BY mean_latency_ms DESC, route)::INTEGER
          AS row_order
FROM routes
WHERE logs >= 5
QUALIFY row_order <= 3
