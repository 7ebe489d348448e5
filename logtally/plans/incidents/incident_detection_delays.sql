WITH alarms AS (
    SELECT service, time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 15 MINUTE AS raised_at,
        count(*) FILTER (status >= 500) AS errors
    FROM requests
    GROUP BY 1, 2
    HAVING errors >= 3 AND 10 * errors >= count(*)
),
tickets AS (
    SELECT ticket_id, service, COLUMNS('ed_at') AT TIME ZONE 'UTC' FROM incident_tickets
)
SELECT ticket_id, t.service, started_at, count(raised_at) AS bad_windows,
    min(raised_at) AS detected_at, epoch(detected_at - started_at) / 60 AS minutes_to_detect
FROM tickets t LEFT JOIN alarms a
    ON a.service = t.service
        AND greatest(raised_at - INTERVAL 15 MINUTE, started_at) < least(raised_at, ended_at)
        AND started_at IS NOT NULL
GROUP BY 1, 2, 3
