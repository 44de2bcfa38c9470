WITH RECURSIVE links AS (
    SELECT caller, callee FROM traced_calls GROUP BY ALL HAVING count(DISTINCT request_id) >= 3
), chains AS (
    SELECT service AS critical_service, service AS dependent, 0 AS hops
    FROM service_catalog
    WHERE critical
    UNION
    SELECT critical_service, caller, hops + 1
    FROM chains JOIN links ON callee = dependent
    WHERE hops < (SELECT count(DISTINCT callee) FROM links)
)
SELECT critical_service, dependent, min(hops) AS hops
FROM chains
WHERE dependent <> critical_service
GROUP BY ALL
