SELECT field,
       field IN ('timestamp', 'level', 'service', 'path', 'status', 'latencyMs', 'msg',
                 'userId', 'host', 'ip', 'requestId', 'sessionId') AS declared,
       count(*) AS records, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM (SELECT broker_time, unnest(list_distinct(json_keys(body))) AS field FROM topic_objects)
GROUP BY field
