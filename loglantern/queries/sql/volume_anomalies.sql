-- The test against three standard deviations is made in whole numbers, so it is exact.
WITH points AS (
    SELECT service, window_start, sum(events) AS x FROM stored_metrics GROUP BY ALL
), baselines AS (
    SELECT *, count(*) OVER before AS n, sum(x) OVER before AS total,
           count(*) OVER before * sum(x * x) OVER before
               - sum(x) OVER before * sum(x) OVER before AS scatter
    FROM points
    WINDOW before AS (PARTITION BY service ORDER BY epoch_us(window_start)
                      RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
)
SELECT service, window_start, x::BIGINT AS events, n AS baseline_points,
       total / n AS baseline_mean, sqrt(scatter / (n * (n - 1))) AS baseline_sd,
       (x - baseline_mean) / baseline_sd AS z_score
FROM baselines
WHERE n >= 10 AND scatter > 0 AND (n * x - total) * (n * x - total) * (n - 1) > 9 * n * scatter
