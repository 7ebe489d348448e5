WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, service,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM requests
    GROUP BY 1, 2
),
baselines AS (
    SELECT *, sum(requests) OVER past::BIGINT AS baseline_requests,
        sum(errors) OVER past::BIGINT AS baseline_errors,
        (baseline_errors + 1) / (baseline_requests + 2) AS p
    FROM windows
    WINDOW past AS (
        PARTITION BY service ORDER BY window_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
SELECT * EXCLUDE (p), (errors - requests * p) / sqrt(requests * p * (1 - p)) AS z_score
FROM baselines
WHERE baseline_requests >= 100 AND z_score > 3.72
