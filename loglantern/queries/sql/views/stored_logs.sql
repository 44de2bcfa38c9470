SELECT * REPLACE (
    make_timestamp(epoch_us(event_time)) AS event_time, latency_ms::BIGINT AS latency_ms
)
FROM raw_logs
