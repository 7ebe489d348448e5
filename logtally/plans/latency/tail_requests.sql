WITH thresholds AS (
    SELECT endpoint, method,
        list(latency_ms ORDER BY latency_ms)[(99 * count(*) + 99) // 100] AS p99_ms
    FROM requests
    WHERE isfinite(latency_ms)
    GROUP BY endpoint, method
)
SELECT record_id, ts, r.endpoint, r.method, region, status, latency_ms, p99_ms
FROM requests r JOIN thresholds t
    ON r.endpoint IS NOT DISTINCT FROM t.endpoint AND r.method IS NOT DISTINCT FROM t.method
WHERE isfinite(latency_ms) AND latency_ms > p99_ms
