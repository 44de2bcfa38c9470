SELECT service, sum(errors)::BIGINT AS total_errors,
       row_number() OVER (ORDER BY sum(errors) DESC, service NULLS LAST)::INTEGER AS row_order
FROM panel_metrics
GROUP BY service
