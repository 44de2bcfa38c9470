SELECT * FROM source_logs
WHERE (length(level) > 20 OR length(ip) > 50 OR length(service) > 100 OR length(user_id) > 100
       OR length(host) > 100 OR length(request_id) > 100 OR length(session_id) > 100
       OR latency_ms NOT BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
  AND event_time::DATE NOT BETWEEN '1582-10-05' AND '1582-10-14'
