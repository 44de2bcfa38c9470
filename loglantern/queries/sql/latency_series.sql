SELECT window_start AS "time", service, latency_ms AS avg_latency_ms FROM panel_metrics
