SELECT service, sum(events)::BIGINT AS total_events,
       row_number() OVER (ORDER BY service NULLS LAST)::INTEGER AS row_order
FROM panel_metrics
GROUP BY service
