SELECT ts::DATE AS event_day, service, row_number() OVER slowest_first::INTEGER AS position,
    record_id, ts, endpoint, status, latency_ms
FROM requests
WHERE isfinite(latency_ms)
WINDOW slowest_first AS (PARTITION BY ts::DATE, service ORDER BY latency_ms DESC, record_id)
QUALIFY position <= 10
