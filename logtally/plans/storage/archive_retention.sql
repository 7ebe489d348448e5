SELECT event_day, tier,
    if(tier = 'hourly', count(DISTINCT (hour(ts), service, region)), count(*)) AS stored_rows,
    count(*) AS requests, count(*) FILTER (status >= 500) AS errors
FROM (
    SELECT *, ts::DATE AS event_day, if(event_day < DATE '2026-05-08', 'hourly', 'detail') AS tier
    FROM requests
)
GROUP BY event_day, tier
