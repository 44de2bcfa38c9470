SELECT caller, callee, count(*) AS calls, count(*) FILTER (status >= 500) AS failed_calls,
       avg(latency_ms) AS mean_latency_ms
FROM traced_calls
GROUP BY ALL
