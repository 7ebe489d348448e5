SELECT region, allowance_seconds, count(*) AS requests,
    count(*) FILTER (received_at > ts + to_seconds(allowance_seconds)) AS late_requests,
    100 * late_requests / count(*) AS late_pct
FROM (SELECT *, unnest([10, 60, 600, 3600, 86400]) AS allowance_seconds FROM requests)
GROUP BY region, allowance_seconds
