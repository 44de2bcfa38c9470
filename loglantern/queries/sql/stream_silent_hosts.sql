WITH beats AS (
    SELECT DISTINCT host, event_time FROM live_logs WHERE host <> ''
)
SELECT host, event_time AS silent_from,
       lead(event_time) OVER (PARTITION BY host ORDER BY event_time) AS resumed_at
FROM beats
QUALIFY coalesce(resumed_at, (SELECT max(event_time) FROM beats)) > event_time + INTERVAL 10 MINUTE
