SELECT id, service, event_time, msg,
       row_number() OVER (PARTITION BY service ORDER BY event_time DESC, id DESC)::INTEGER
           AS row_order,
       count(*) OVER (PARTITION BY service) AS total_matches
FROM stored_logs
WHERE contains(translate(msg, 'TIMEOU', 'timeou'), 'timeout')
QUALIFY row_order <= 20
