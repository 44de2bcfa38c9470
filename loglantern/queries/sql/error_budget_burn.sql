WITH days AS (
    SELECT service, window_start::DATE AS log_date, team,
           CASE WHEN error_budget > 0 AND NOT isnan(error_budget) THEN error_budget END AS budget,
           sum(events)::BIGINT AS events, sum(errors)::BIGINT AS errors
    FROM stored_metrics JOIN service_catalog USING (service)
    GROUP BY ALL
)
SELECT * EXCLUDE (budget), errors / (nullif(events, 0) * budget) AS burn_rate,
       sum(errors) OVER so_far / (nullif(sum(events) OVER so_far, 0) * budget) AS running_burn_rate
FROM days
WINDOW so_far AS (PARTITION BY service ORDER BY log_date)
