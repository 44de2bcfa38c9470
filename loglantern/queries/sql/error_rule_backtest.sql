WITH thresholds AS (
    SELECT unnest([1, 5, 10, 25, 50]) AS threshold_percent
), usable AS (
    SELECT * FROM reported_incidents
    WHERE service IS NOT NULL AND coalesce(ended_at, 'infinity') > started_at
), firing AS (
    SELECT * FROM ten_minute_windows JOIN thresholds ON errors * 100 > events * threshold_percent
), matched AS (
    SELECT * FROM firing JOIN usable USING (service)
    WHERE started_at < window_end AND window_start < coalesce(ended_at, 'infinity')
), delays AS (
    SELECT threshold_percent, min(epoch_us(window_end) - epoch_us(started_at)) / 1e6 AS delay
    FROM matched
    GROUP BY threshold_percent, incident_id
)
SELECT threshold_percent,
       (SELECT count(*) FROM firing WHERE threshold_percent = t.threshold_percent) AS fired_windows,
       (SELECT count(DISTINCT (service, window_start)) FROM matched
        WHERE threshold_percent = t.threshold_percent) AS true_windows,
       (SELECT count(*) FROM usable) AS incidents,
       (SELECT count(*) FROM delays WHERE threshold_percent = t.threshold_percent) AS detected,
       (SELECT avg(delay) FROM delays WHERE threshold_percent = t.threshold_percent)
           AS mean_delay_seconds
FROM thresholds t
