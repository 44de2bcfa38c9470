SELECT window_start, service, events AS raw_rows, alerts AS alert_rows,
       if(closed, events, NULL) AS events, if(closed, errors, NULL) AS errors,
       if(closed, latency_ms, NULL) AS latency_ms
FROM fitting_minutes
WHERE source = 'live'
