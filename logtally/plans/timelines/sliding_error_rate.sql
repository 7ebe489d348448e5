SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, service,
    count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    (20000 * errors + requests) // (2 * requests) / 100 AS error_rate_pct
FROM (
    SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM requests
)
GROUP BY 1, 2, 3
