WITH counts AS (
    SELECT ts::DATE AS event_day, service, endpoint,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM requests
    GROUP BY 1, 2, 3
)
SELECT event_day, service,
    row_number() OVER (same_day ORDER BY errors DESC, endpoint NULLS FIRST)::INTEGER AS position,
    endpoint, requests, errors, 100 * errors / sum(errors) OVER same_day AS error_share_pct
FROM counts
WHERE errors > 0
WINDOW same_day AS (PARTITION BY event_day, service)
QUALIFY position <= 3
