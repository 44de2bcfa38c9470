WITH RECURSIVE failed AS (
    SELECT caller, callee, count(*) AS calls FROM traced_calls WHERE status >= 500 GROUP BY ALL
), services AS (
    SELECT service, count(*) OVER () AS n
    FROM (SELECT caller AS service FROM failed UNION SELECT callee FROM failed)
), shares AS (
    SELECT caller, callee, calls / sum(calls) OVER (PARTITION BY caller) AS share FROM failed
    UNION ALL
    SELECT giver.service, taker.service, 1 / giver.n
    FROM services giver JOIN services taker ON giver.service NOT IN (SELECT caller FROM failed)
    UNION ALL
    SELECT service, service, 0 FROM services
), scores AS (
    SELECT service, n, 1 / n AS score, 0 AS step FROM services
    UNION ALL
    SELECT callee, n, 0.15 / n + 0.85 * sum(score * share), step + 1
    FROM scores JOIN shares ON caller = service
    WHERE step < 20
    GROUP BY callee, n, step
)
SELECT service,
       (SELECT coalesce(sum(calls), 0) FROM failed WHERE callee = service)::BIGINT AS failed_calls,
       score
FROM scores
WHERE step = 20
