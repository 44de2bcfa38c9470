SELECT regexp_replace(trim(regexp_extract(msg, '^[^\r\n]*'), ' '),
                      '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS signature,
       count(*) AS logs, count(DISTINCT service) AS services,
       min(event_time) AS first_seen, max(event_time) AS last_seen, min(id) AS example_id
FROM stored_logs
WHERE msg IS NOT NULL AND (level = 'ERROR' OR status >= 500)
GROUP BY ALL
