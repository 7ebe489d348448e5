WITH windows AS (
    SELECT date_trunc('minute', ts) AS window_start, service,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM requests
    GROUP BY 1, 2
)
SELECT window_start, service,
    sum(requests) OVER long_span::BIGINT AS long_requests,
    sum(errors) OVER long_span::BIGINT AS long_errors,
    sum(requests) OVER short_span::BIGINT AS short_requests,
    sum(errors) OVER short_span::BIGINT AS short_errors,
    100 * long_errors / long_requests AS long_burn,
    100 * short_errors / short_requests AS short_burn
FROM windows
WINDOW
    long_span AS (PARTITION BY service ORDER BY window_start RANGE INTERVAL 59 MINUTE PRECEDING),
    short_span AS (PARTITION BY service ORDER BY window_start RANGE INTERVAL 4 MINUTE PRECEDING)
QUALIFY long_requests >= 10
    AND 1000 * long_errors >= 144 * long_requests
    AND 1000 * short_errors >= 144 * short_requests
