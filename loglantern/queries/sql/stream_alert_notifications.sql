WITH RECURSIVE queue AS (
    SELECT *,
           row_number() OVER (PARTITION BY service
                              ORDER BY moment, topic_partition, record_offset) AS place,
           count(*) OVER (PARTITION BY service ORDER BY epoch_us(moment)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 599999999 FOLLOWING) AS last_covered
    FROM (SELECT *, least(event_time, broker_time) AS moment FROM live_logs)
    WHERE status >= 500 OR latency_ms > 2000
), notifying AS (
    SELECT * FROM queue WHERE place = 1
    UNION ALL
    SELECT q.*
    FROM notifying n
    JOIN queue q ON q.service IS NOT DISTINCT FROM n.service AND q.place = n.last_covered + 1
)
SELECT topic_partition, record_offset, event_time, service, status, latency_ms,
       msg, request_id, host
FROM notifying
