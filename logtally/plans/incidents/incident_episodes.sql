WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, service,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM requests
    GROUP BY 1, 2
),
bad AS (
    SELECT *,
        window_start - INTERVAL 15 MINUTE * rank() OVER (PARTITION BY service ORDER BY window_start)
            AS episode
    FROM windows
    WHERE errors >= 3 AND 10 * errors >= requests
)
SELECT service, min(window_start) AS started_at, max(window_start) + INTERVAL 15 MINUTE AS ended_at,
    sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors,
    max((20000 * errors + requests) // (2 * requests) / 100) AS peak_rate_pct
FROM bad
GROUP BY service, episode
