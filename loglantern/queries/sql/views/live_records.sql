SELECT topic_partition, record_offset, broker_time, value, body,
       body ->> 'timestamp' AS "timestamp",
       body ->> 'level' AS level,
       body ->> 'service' AS service,
       body ->> 'path' AS path,
       CASE WHEN json_type(body, 'status') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'status' AS INTEGER) END AS status,
       CASE WHEN json_type(body, 'latencyMs') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'latencyMs' AS BIGINT) END AS latency_ms,
       body ->> 'msg' AS msg,
       body ->> 'userId' AS user_id,
       body ->> 'host' AS host,
       body ->> 'ip' AS ip,
       body ->> 'requestId' AS request_id,
       body ->> 'sessionId' AS session_id
FROM topic_objects
