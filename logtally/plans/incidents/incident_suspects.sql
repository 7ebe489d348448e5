WITH covered AS (
    SELECT ticket_id, status, unnest(['region', 'endpoint', 'user_agent']) AS dimension,
        unnest([region, endpoint, user_agent]) AS suspect
    FROM incident_tickets t JOIN requests r
        ON r.service = t.service AND r.ts >= t.started_at AT TIME ZONE 'UTC'
        AND (t.ended_at IS NULL OR r.ts < t.ended_at AT TIME ZONE 'UTC')
),
counts AS (
    SELECT ticket_id, dimension, suspect,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM covered
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT *,
        (errors * sum(requests) OVER ticket - requests * sum(errors) OVER ticket)
            / sum(requests) OVER ticket AS excess_errors
    FROM counts
    WINDOW ticket AS (PARTITION BY ticket_id, dimension)
    QUALIFY sum(errors) OVER ticket > 0
)
SELECT DISTINCT ON (ticket_id, dimension) *
FROM compared
ORDER BY excess_errors DESC, suspect NULLS FIRST
