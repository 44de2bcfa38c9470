WITH flagged AS (
    SELECT service, level,
           (level = 'ERROR') IS TRUE AS by_level, (status >= 500) IS TRUE AS by_status
    FROM raw_logs
)
SELECT service, count(*) AS logs,
       count(*) FILTER (by_level AND by_status) AS both_errors,
       count(*) FILTER (by_level AND NOT by_status) AS level_only,
       count(*) FILTER (NOT by_level AND by_status) AS status_only,
       count(*) FILTER (NOT by_level AND NOT by_status) AS neither,
       count(*) FILTER ((level IN ('DEBUG', 'INFO', 'WARN', 'ERROR')) IS NOT TRUE) AS unknown_levels
FROM flagged
GROUP BY service
