WITH calendar AS (
    SELECT service, unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS window_start
    FROM (SELECT DISTINCT service, ts::DATE::TIMESTAMP AS day FROM requests)
),
counts AS (
    SELECT window_start, c.service, count(ts) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM calendar c LEFT JOIN requests r
        ON r.service IS NOT DISTINCT FROM c.service AND date_trunc('minute', ts) = window_start
    GROUP BY 1, 2
)
SELECT *, (20000 * errors + requests) // nullif(2 * requests, 0) / 100 AS error_rate_pct
FROM counts
