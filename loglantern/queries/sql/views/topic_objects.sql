-- DuckDB also accepts trailing commas, NaN and Infinity, which are looked for outside strings.
SELECT topic_partition, record_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, value,
       CASE WHEN json_valid(value)
             AND regexp_matches(value, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(value, '"([^"\\]|\\.)*"', '""', 'g'),
                                    '(?i),\s*[}\]]|nan|inf')
            THEN value END AS body
FROM log_topic
