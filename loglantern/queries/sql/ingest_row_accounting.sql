SELECT source, count(record_key) AS records,
       count(record_key) - count(event_time) AS rejected,
       count(event_time) AS raw_rows,
       count(DISTINCT (date_trunc('minute', event_time), service))
           FILTER (event_time IS NOT NULL) AS metric_rows,
       count(event_time) FILTER (status >= 500 OR latency_ms > 2000) AS alert_rows
FROM (VALUES ('live'), ('history')) sources(source)
LEFT JOIN timed_records USING (source)
GROUP BY source
