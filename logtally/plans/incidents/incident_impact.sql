SELECT ticket_id, t.service, count(ts) AS requests, count(*) FILTER (status >= 500) AS errors,
    count(*) FILTER (status = 429) AS throttled,
    count(DISTINCT user_id) FILTER (status >= 500) AS affected_users,
    min(ts) FILTER (status >= 500) AS first_error_at,
    max(ts) FILTER (status >= 500) AS last_error_at
FROM incident_tickets t LEFT JOIN requests r
    ON r.service = t.service AND r.ts >= t.started_at AT TIME ZONE 'UTC'
        AND (t.ended_at IS NULL OR r.ts < t.ended_at AT TIME ZONE 'UTC')
GROUP BY ticket_id, t.service
