SELECT service, count(*) AS observations,
       CASE WHEN count(DISTINCT events) > 1 THEN regr_slope(latency_ms, events) END AS slope,
       CASE WHEN count(DISTINCT events) > 1
            THEN regr_intercept(latency_ms, events) END AS intercept,
       CASE WHEN count(DISTINCT events) > 1 AND count(DISTINCT latency_ms) > 1
            THEN corr(latency_ms, events) ** 2 END AS r_squared
FROM aggregated_logs
WHERE latency_ms IS NOT NULL
GROUP BY service
