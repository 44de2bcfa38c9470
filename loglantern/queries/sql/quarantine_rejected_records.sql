SELECT source, record_key,
       CASE WHEN source = 'live' AND coalesce(value, '') = '' THEN 'no_payload'
            WHEN source = 'live' AND body IS NULL THEN 'not_json_object'
            WHEN "timestamp" IS NULL THEN 'no_time'
            ELSE 'bad_time' END AS reason,
       if(source = 'live', value, "timestamp") AS evidence
FROM timed_records
WHERE event_time IS NULL
