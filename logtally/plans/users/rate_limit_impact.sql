WITH numbered AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id, date_trunc('minute', ts)) AS nth
    FROM requests
    WHERE user_id IS NOT NULL
)
SELECT limit_per_minute, count(nth) AS refused_requests,
    count(*) FILTER (nth = limit_per_minute + 1) AS user_minutes, count(DISTINCT user_id) AS users
FROM (SELECT unnest([2, 5, 10, 30, 100, 1000]) AS limit_per_minute)
    LEFT JOIN numbered ON nth > limit_per_minute
GROUP BY limit_per_minute
