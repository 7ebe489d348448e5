WITH steps AS (
    SELECT lag(endpoint) OVER in_time AS from_endpoint, endpoint AS to_endpoint, status
    FROM (SELECT DISTINCT * FROM requests WHERE user_id IS NOT NULL AND endpoint IS NOT NULL)
    WINDOW in_time AS (PARTITION BY user_id ORDER BY ts, record_id)
    QUALIFY ts - lag(ts) OVER in_time <= INTERVAL 30 MINUTE
)
SELECT from_endpoint, to_endpoint, count(*) AS transitions,
    count(*) FILTER (status >= 500) AS failed,
    count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS share
FROM steps
GROUP BY from_endpoint, to_endpoint
