SELECT * FROM stored_metrics
WHERE window_start BETWEEN '2025-03-04 06:00:00' AND '2025-03-10 18:00:00'
