WITH graded AS (
    SELECT *, unnest(['hour', 'day']) AS grain
    FROM (SELECT *, sum(events) OVER (PARTITION BY service, window_start) AS window_events
          FROM stored_metrics)
)
SELECT grain, date_trunc(grain, window_start) AS period_start, service,
       sum(events)::BIGINT AS events, sum(errors)::BIGINT AS errors,
       sum(errors) / nullif(sum(events), 0) AS error_rate,
       sum(latency_ms * events) / nullif(sum(events) FILTER (latency_ms IS NOT NULL), 0)
           AS weighted_latency_ms,
       max(window_events)::BIGINT AS peak_events
FROM graded
GROUP BY ALL
