SELECT _id, "timestamp", level, service, path,
       TRY_CAST(regexp_extract(status, '^[ \t\r\n]*([+-]?\d+)[ \t\r\n]*$', 1) AS INTEGER) AS status,
       TRY_CAST(regexp_extract(latencyMs, '^[ \t\r\n]*([+-]?\d+)[ \t\r\n]*$', 1) AS BIGINT)
           AS latency_ms,
       msg, userId AS user_id, host, ip, requestId AS request_id, sessionId AS session_id
FROM log_documents
