SELECT * REPLACE (
    make_timestamp(epoch_us(started_at)) AS started_at,
    make_timestamp(epoch_us(ended_at)) AS ended_at
)
FROM incident_labels
