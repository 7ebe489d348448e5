SELECT line_id,
    ts, service, endpoint, method, status, latency_ms, bytes, region, user_id, user_agent
FROM classified_lines
WHERE outcome = 'corrupt' AND ts IS NOT NULL
    AND status IS NOT NULL AND regexp_full_match(doc ->> 'status', '-?\d+')
    AND ((doc ->> 'bytes') IS NULL
        OR bytes IS NOT NULL AND regexp_full_match(doc ->> 'bytes', '-?\d+'))
    AND ((doc ->> 'latency_ms') IS NULL
        OR json_type(doc, '$.latency_ms') = 'DOUBLE'
        OR regexp_full_match(doc ->> 'latency_ms', '-?\d+(\.\d+)?|NaN|-?Infinity'))
