SELECT *, row_number() OVER (ORDER BY service NULLS LAST)::INTEGER AS row_order
FROM (
    SELECT service, errors, window_start AS "time"
    FROM panel_metrics
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY window_start DESC, errors DESC) = 1
)
