-- The job's percentile sketch equals these exact ranks in groups of up to a few thousand values.
SELECT endpoint, method, count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    coalesce(round(TRY_CAST(avg(latency_ms) AS DECIMAL(38, 9)), 2), avg(latency_ms))
        AS mean_latency_ms,
    round(quantile_disc(latency_ms, 0.50) FILTER (NOT isnan(latency_ms)), 2) AS p50_ms,
    round(quantile_disc(latency_ms, 0.95) FILTER (NOT isnan(latency_ms)), 2) AS p95_ms,
    round(quantile_disc(latency_ms, 0.99) FILTER (NOT isnan(latency_ms)), 2) AS p99_ms,
    (20 * sum(bytes) + 1048576) // 2097152 / 10 AS mb_served,
    (200000 * errors + requests) // (2 * requests) / 1000 AS error_rate_pct
FROM line_requests
GROUP BY endpoint, method
