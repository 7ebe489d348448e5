-- The job's percentile sketch equals these exact ranks in groups of up to a few thousand values.
SELECT service, region, count(*) AS requests,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    round(quantile_disc(latency_ms, 0.95) FILTER (NOT isnan(latency_ms)), 2) AS p95_ms
FROM line_requests
GROUP BY service, region
