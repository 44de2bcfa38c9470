WITH steps AS (
    SELECT *, record_offset - 1
              - lag(record_offset) OVER (PARTITION BY topic_partition ORDER BY record_offset) AS gap
    FROM timed_records
    WHERE source = 'live'
)
SELECT topic_partition, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS longest_gap,
       coalesce(sum(strlen(value)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (broker_time > event_time + INTERVAL 5 MINUTE) AS delayed_logs
FROM steps
GROUP BY topic_partition
