SELECT id, window_start, service, events, errors,
       CASE WHEN window_end > window_start
            THEN events / ((epoch_us(window_end) - epoch_us(window_start)) / 1e6)
       END AS events_per_sec,
       errors / nullif(events, 0) AS error_rate
FROM stored_metrics
