WITH hosts AS (
    SELECT service, host, count(*) AS logs, count(*) FILTER (status >= 500) AS errors
    FROM raw_logs
    WHERE host <> ''
    GROUP BY ALL
), rated AS (
    SELECT *, errors / logs AS error_rate,
           (sum(errors) OVER peers - errors) / nullif(sum(logs) OVER peers - logs, 0)
               AS peer_error_rate
    FROM hosts
    WINDOW peers AS (PARTITION BY service)
)
SELECT *,
       (logs >= 20 AND errors * 20 > logs AND error_rate > 2 * peer_error_rate) IS TRUE AS outlier
FROM rated
