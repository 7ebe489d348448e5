SELECT service, region, count(*) AS requests,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    quantile_cont(latency_ms, 0.95) FILTER (isfinite(latency_ms)) AS p95_ms
FROM requests
GROUP BY service, region
