WITH calls AS (
    SELECT user_id, endpoint, method, ts, max(status) AS status
    FROM requests
    WHERE user_id IS NOT NULL AND endpoint IS NOT NULL AND method IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
marked AS (
    SELECT *,
        lag(status >= 500 OR status = 429) OVER in_time
            AND ts - lag(ts) OVER in_time <= INTERVAL 60 SECOND AS is_retry
    FROM calls
    WINDOW in_time AS (PARTITION BY user_id, endpoint, method ORDER BY ts)
),
chained AS (
    SELECT *,
        max(ts) FILTER (is_retry IS NOT TRUE)
            OVER (PARTITION BY user_id, endpoint, method ORDER BY ts) AS first_ts
    FROM marked
)
SELECT user_id, endpoint, method, first_ts, max(ts) AS last_ts, count(*) AS attempts,
    arg_max(status, ts) AS final_status, final_status < 400 AS recovered
FROM chained
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
