WITH RECURSIVE probes AS (
    SELECT DISTINCT user_id, endpoint
    FROM requests
    WHERE user_id IS NOT NULL
        AND endpoint IN (SELECT endpoint FROM requests GROUP BY 1 HAVING bool_and(status = 404))
),
reachable (user_id, other) AS (
    SELECT user_id, user_id FROM probes
    UNION
    SELECT r.user_id, far.user_id
    FROM reachable r
    JOIN probes near ON near.user_id = r.other
    JOIN probes far ON far.endpoint = near.endpoint
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    count(DISTINCT endpoint) AS dead_endpoints
FROM reachable JOIN probes USING (user_id)
GROUP BY user_id
