SELECT window_start AS "time", service, events AS event_count FROM panel_metrics
