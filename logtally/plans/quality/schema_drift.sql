SELECT member.key AS field_name,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float'
        ELSE lower(member.type)
    END AS json_type,
    member.key IN (
        'ts', 'service', 'endpoint', 'method', 'status', 'latency_ms', 'bytes', 'region',
        'user_id', 'user_agent'
    ) AS declared,
    count(*) AS line_count, count(DISTINCT shard_id) AS shard_count, min(line_id) AS first_line_id
FROM json_lines, LATERAL json_each(doc) AS member
GROUP BY 1, 2, 3
