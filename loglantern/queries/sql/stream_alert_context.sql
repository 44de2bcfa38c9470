SELECT f.topic_partition, f.record_offset,
       c.topic_partition AS context_partition, c.record_offset AS context_offset,
       request_id, f.service, c.service AS context_service, c.status AS context_status
FROM live_logs f JOIN live_logs c USING (request_id)
WHERE f.status >= 500 AND request_id <> '' AND f.service <> c.service
  AND abs(epoch_us(f.event_time) - epoch_us(c.event_time)) <= 60000000
