SELECT window_minutes, time_bucket(to_minutes(window_minutes), ts) AS window_start, service,
    count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    (20000 * errors + requests) // (2 * requests) / 100 AS error_rate_pct
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS window_minutes FROM requests)
GROUP BY 1, 2, 3
