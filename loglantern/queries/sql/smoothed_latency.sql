WITH RECURSIVE series AS (
    SELECT id, service, window_start, latency_ms,
           row_number() OVER (PARTITION BY service ORDER BY window_start, id) AS place
    FROM stored_metrics
    WHERE latency_ms IS NOT NULL
), smoothed AS (
    SELECT *, latency_ms AS smoothed_ms FROM series WHERE place = 1
    UNION ALL
    SELECT s.*, 0.2 * s.latency_ms + 0.8 * p.smoothed_ms
    FROM smoothed p
    JOIN series s ON s.service IS NOT DISTINCT FROM p.service AND s.place = p.place + 1
)
SELECT * EXCLUDE (place) FROM smoothed
