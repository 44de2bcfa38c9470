SELECT level AS log_level, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, level NULLS LAST)::INTEGER AS row_order
FROM stored_logs
WHERE event_time BETWEEN '2025-03-04 06:00:00' AND '2025-03-10 18:00:00'
GROUP BY level
