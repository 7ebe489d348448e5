SELECT service, status, (status >= 500)::INTEGER AS is_error,
    (status BETWEEN 400 AND 499)::INTEGER AS is_client_error, count(*) AS requests,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY service) AS share_pct,
    avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms
FROM requests
GROUP BY service, status
