WITH service_days AS (
    SELECT service, unnest((SELECT list(DISTINCT ts::DATE::TIMESTAMP) FROM requests)) AS day
    FROM (SELECT DISTINCT service FROM requests WHERE service IS NOT NULL)
),
calendar AS (
    SELECT service, unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS window_start
    FROM service_days
),
hours AS (
    SELECT window_start, c.service, count(ts) AS requests
    FROM calendar c LEFT JOIN requests r
        ON r.service = c.service AND date_trunc('hour', ts) = window_start
    GROUP BY 1, 2
)
SELECT *, median(requests::DOUBLE) OVER same_hour AS usual,
    mad(requests::DOUBLE) OVER same_hour AS mad,
    (requests - usual) / greatest(1.4826 * mad, sqrt(usual), 1) AS score
FROM hours
WINDOW same_hour AS (PARTITION BY service, hour(window_start))
QUALIFY abs(score) > 3.5
