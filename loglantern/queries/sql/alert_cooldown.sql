WITH RECURSIVE queue AS (
    SELECT id, service, event_time,
           row_number() OVER (PARTITION BY service ORDER BY event_time, id) AS place,
           count(*) OVER (PARTITION BY service ORDER BY epoch_us(event_time)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 599999999 FOLLOWING) AS last_covered
    FROM alerting_logs
), notifying AS (
    SELECT * FROM queue WHERE place = 1
    UNION ALL
    SELECT q.*
    FROM notifying n
    JOIN queue q ON q.service IS NOT DISTINCT FROM n.service AND q.place = n.last_covered + 1
)
SELECT id AS log_id, service, event_time, last_covered - place AS suppressed FROM notifying
