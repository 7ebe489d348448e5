SELECT service, lag(ts) OVER (PARTITION BY service ORDER BY ts) AS last_seen, ts AS next_seen,
    (epoch_us(next_seen) - epoch_us(last_seen)) / 1000000 AS gap_seconds
FROM requests
WHERE service IS NOT NULL
QUALIFY gap_seconds > 900
