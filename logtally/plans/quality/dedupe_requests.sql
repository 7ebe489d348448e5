SELECT *, count(*) OVER same AS copies
FROM requests
WINDOW same AS (
    PARTITION BY
        ts, service, endpoint, method, status, latency_ms, bytes, region, user_id, user_agent
)
QUALIFY row_number() OVER (same ORDER BY received_at, record_id) = 1
