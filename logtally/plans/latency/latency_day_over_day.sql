WITH daily AS (
    SELECT ts::DATE AS event_day, endpoint, method, count(*) AS samples,
        list(latency_ms ORDER BY latency_ms)[(95 * count(*) + 99) // 100] AS p95_ms
    FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
    GROUP BY 1, 2, 3
)
SELECT today.*, earlier.p95_ms AS previous_p95_ms, today.p95_ms / earlier.p95_ms AS ratio
FROM daily today LEFT JOIN daily earlier
    ON earlier.event_day = today.event_day - 1
    AND earlier.endpoint IS NOT DISTINCT FROM today.endpoint
    AND earlier.method IS NOT DISTINCT FROM today.method
