WITH buckets AS (
    SELECT service,
        coalesce(list_max([1 << n FOR n IN range(17) IF (1 << n) <= latency_ms]), 0)::INTEGER
            AS lower_ms,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM requests
    WHERE isfinite(latency_ms) AND latency_ms >= 0
    GROUP BY 1, 2
)
SELECT *,
    100 * sum(requests) OVER (own ORDER BY lower_ms) / sum(requests) OVER own AS cumulative_pct
FROM buckets
WINDOW own AS (PARTITION BY service)
