-- The job's percentile sketch equals these exact ranks in groups of up to a few thousand values.
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, service, count(*) AS samples,
    quantile_disc(latency_ms, 0.50) AS p50_ms,
    quantile_disc(latency_ms, 0.95) AS p95_ms,
    quantile_disc(latency_ms, 0.99) AS p99_ms,
    max(latency_ms) AS max_ms
FROM requests
WHERE isfinite(latency_ms)
GROUP BY 1, 2
