-- Linking each alert to the one before it connects the same groups as linking all pairs.
WITH RECURSIVE neighbours AS (
    SELECT id, lag(id) OVER (PARTITION BY request_id ORDER BY id) AS other
    FROM alerting_logs
    WHERE request_id <> ''
    QUALIFY other IS NOT NULL
    UNION ALL
    SELECT id, lag(id) OVER on_host
    FROM alerting_logs
    WHERE host <> ''
    WINDOW on_host AS (PARTITION BY host ORDER BY event_time, id)
    QUALIFY event_time <= lag(event_time) OVER on_host + INTERVAL 60 SECOND
), links AS (
    SELECT id, other FROM neighbours UNION SELECT other, id FROM neighbours
), least_ids(id, group_id) USING KEY (id) AS (
    SELECT id, id FROM alerting_logs
    UNION ALL
    SELECT links.other, min(changed.group_id)
    FROM least_ids changed
    JOIN links ON links.id = changed.id
    JOIN recurring.least_ids known ON known.id = links.other
    WHERE changed.group_id < known.group_id
    GROUP BY links.other
)
SELECT id AS log_id, group_id, count(*) OVER whole AS group_size,
       count(DISTINCT service) OVER whole AS group_services
FROM least_ids JOIN alerting_logs USING (id)
WINDOW whole AS (PARTITION BY group_id)
