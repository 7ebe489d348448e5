WITH daily AS (
    SELECT ts::DATE AS event_day, service,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM requests
    GROUP BY 1, 2
)
SELECT *, 100 * (requests - errors) / requests AS availability_pct,
    100 * errors <= requests AS target_met,
    10000 * sum(errors) OVER so_far / sum(requests) OVER so_far AS budget_used_pct
FROM daily
WINDOW so_far AS (PARTITION BY service, date_trunc('month', event_day) ORDER BY event_day)
