WITH feeds AS (
    SELECT 'records' AS feed, ts, status, bytes FROM requests
    UNION ALL
    SELECT 'lines', ts, status, bytes FROM line_requests
)
SELECT ts::DATE AS event_day, feed, count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    sum(bytes)::BIGINT AS total_bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM feeds
GROUP BY 1, 2
