WITH spans AS (
    SELECT user_id, ts,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(ts)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS in_span
    FROM requests
    WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS requests, max(in_span) AS peak_requests,
    first(ts ORDER BY in_span DESC, ts) AS peak_start
FROM spans
GROUP BY user_id
