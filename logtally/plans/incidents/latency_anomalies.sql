WITH served AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, service, latency_ms
    FROM requests
    WHERE status < 500 AND isfinite(latency_ms) AND latency_ms > 0
)
SELECT DISTINCT ON (window_start, service) window_start, service,
    count(*) OVER own AS samples, count(*) OVER past AS baseline_samples,
    exp(avg(ln(latency_ms)) OVER own) AS typical_ms,
    exp(avg(ln(latency_ms)) OVER past) AS baseline_ms,
    typical_ms / baseline_ms AS ratio
FROM served
WINDOW
    own AS (PARTITION BY service, window_start),
    past AS (
        PARTITION BY service ORDER BY window_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
QUALIFY samples >= 10 AND baseline_samples >= 10 AND ratio >= 2
