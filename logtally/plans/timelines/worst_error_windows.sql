WITH windows AS (
    SELECT date_trunc('hour', ts) AS window_start, service,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM requests
    GROUP BY 1, 2
),
rated AS (
    SELECT *, (20000 * errors + requests) // (2 * requests) / 100 AS error_rate_pct
    FROM windows
    WHERE requests >= 10
)
SELECT row_number() OVER worst_first::INTEGER AS position, *
FROM rated
WINDOW worst_first AS (
    ORDER BY error_rate_pct DESC, requests DESC, window_start, service NULLS FIRST
)
QUALIFY position <= 50
