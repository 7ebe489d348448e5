-- The validated inputs of the other statements, with times as plain UTC timestamps.
-- Lines are read as strict JSON; single quotes and trailing text have tests of their own.
-- A rate is rounded half up in integers: (2 * scale * part + whole) // (2 * whole).
WITH records AS (
    SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at)
    FROM request_log
),
requests AS (
    SELECT * FROM records WHERE ts IS NOT NULL AND status IS NOT NULL
),
json_lines AS (
    SELECT *,
        CASE WHEN regexp_matches(raw_line, '^\s*\{') THEN TRY_CAST(raw_line AS JSON) END AS doc
    FROM log_lines
),
parsed_lines AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(doc ->> 'ts', '[\d-]{10}T[\d:]{8}(\.\d+)?')
                THEN TRY_CAST(doc ->> 'ts' AS TIMESTAMP)
            WHEN regexp_full_match(doc ->> 'ts', '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-][\d:]+)')
                THEN TRY_CAST(doc ->> 'ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS ts,
        doc ->> 'service' AS service,
        doc ->> 'endpoint' AS endpoint,
        doc ->> 'method' AS method,
        TRY_CAST(doc ->> 'status' AS INTEGER) AS status,
        TRY_CAST(doc ->> 'latency_ms' AS DOUBLE) AS latency_ms,
        TRY_CAST(doc ->> 'bytes' AS BIGINT) AS bytes,
        doc ->> 'region' AS region,
        doc ->> 'user_id' AS user_id,
        doc ->> 'user_agent' AS user_agent
    FROM json_lines
),
classified_lines AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(raw_line, '[[:space:]]*') THEN 'blank'
            WHEN doc IS NULL
                OR json_type(doc, '$.status') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                OR json_type(doc, '$.bytes') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                OR (status IS NULL AND (doc ->> 'status') IS NOT NULL)
                OR (bytes IS NULL AND (doc ->> 'bytes') IS NOT NULL)
                OR (json_type(doc, '$.latency_ms') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    AND (doc ->> 'latency_ms') NOT IN ('NaN', 'Infinity', '-Infinity'))
                THEN 'corrupt'
            WHEN (doc ->> 'ts') IS NULL THEN 'missing_ts'
            WHEN status IS NULL THEN 'missing_status'
            WHEN ts IS NULL THEN 'bad_ts'
            ELSE 'ok'
        END AS outcome
    FROM parsed_lines
),
line_requests AS (
    SELECT * EXCLUDE (raw_line, doc, outcome) FROM classified_lines WHERE outcome = 'ok'
)
