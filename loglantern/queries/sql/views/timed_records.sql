WITH records AS (
    SELECT 'live' AS source, topic_partition || ':' || record_offset AS record_key, *
    FROM live_records
    UNION ALL BY NAME
    SELECT 'history' AS source, _id AS record_key, * FROM history_records
), parts AS (
    SELECT *, regexp_extract(
        "timestamp",
        '^[ \t\r\n]*(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?'
        || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?[ \t\r\n]*$',
        ['day', 'clock', 'fraction', 'sign', 'zone']) AS part
    FROM records
)
SELECT * EXCLUDE (part),
       CASE WHEN part.day >= '0001' THEN make_timestamp(
           epoch_us(TRY_CAST(part.day AS DATE))
           + coalesce(epoch_us(TRY_CAST(part.clock AS TIME)), 0)
           + rpad(part.fraction, 6, '0')::BIGINT
           + coalesce(epoch_us(TRY_CAST(part.zone AS TIME)), 0) * if(part.sign = '+', -1, 1)
       ) END AS event_time
FROM parts
