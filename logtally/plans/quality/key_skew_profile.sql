WITH sizes AS (
    SELECT 'endpoint_method' AS key_name, count(*) AS size FROM requests GROUP BY endpoint, method
    UNION ALL
    SELECT 'minute_service', count(*) FROM requests GROUP BY date_trunc('minute', ts), service
    UNION ALL
    SELECT 'service_region', count(*) FROM requests GROUP BY service, region
    UNION ALL
    SELECT 'user', count(*) FROM requests GROUP BY user_id
),
ranked AS (
    SELECT *, sum(size) OVER (PARTITION BY key_name) AS total,
        sum(size) OVER (PARTITION BY key_name ORDER BY size DESC ROWS UNBOUNDED PRECEDING) AS held
    FROM sizes
)
SELECT key_name, count(*) AS group_count, max(size) AS largest_group,
    100 * max(size) / sum(size) AS largest_share_pct,
    count(*) FILTER (2 * (held - size) < total) AS groups_for_half,
    count(*) FILTER (size = 1) AS single_request_groups
FROM ranked
GROUP BY key_name
