WITH edges AS (
    SELECT service, unnest([1, -1]) AS change,
        unnest([ts, ts + to_microseconds(round(latency_ms * 1000)::BIGINT)]) AS instant
    FROM requests
    WHERE isfinite(latency_ms) AND latency_ms BETWEEN 0.001 AND 86400000
),
loads AS (
    SELECT *, sum(change) OVER (PARTITION BY service ORDER BY instant)::BIGINT AS in_flight
    FROM edges
)
SELECT date_trunc('hour', instant) AS window_start, service, count(*) AS started,
    max(in_flight) AS peak_in_flight, first(instant ORDER BY in_flight DESC, instant) AS peak_at
FROM loads
WHERE change = 1
GROUP BY 1, 2
