WITH texts AS (
    SELECT received_at::DATE AS received_day, (latency_ms + 0.0)::VARCHAR AS latency_ms,
        COLUMNS(* EXCLUDE (record_id, received_at, latency_ms))::VARCHAR
    FROM records
)
SELECT received_day, field_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count
FROM texts UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (received_day))))
GROUP BY received_day, field_name
