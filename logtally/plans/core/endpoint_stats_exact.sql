SELECT endpoint, method, count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms,
    quantile_cont(latency_ms, 0.50) FILTER (isfinite(latency_ms)) AS p50_ms,
    quantile_cont(latency_ms, 0.95) FILTER (isfinite(latency_ms)) AS p95_ms,
    quantile_cont(latency_ms, 0.99) FILTER (isfinite(latency_ms)) AS p99_ms,
    sum(bytes) / 1048576 AS mb_served,
    100 * errors / count(*) AS error_rate_pct
FROM requests
GROUP BY endpoint, method
