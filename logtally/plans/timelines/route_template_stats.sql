WITH paths AS (
    SELECT *, split_part(endpoint, '?', 1) AS bare,
        translate(bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        CASE WHEN regexp_full_match(lowered, '/+') THEN '/' ELSE rtrim(lowered, '/') END AS path,
        [if(regexp_full_match(part, '[0-9]+'), '{id}', part) FOR part IN split(path, '/')] AS parts
    FROM requests
)
SELECT CASE WHEN endpoint IS NOT NULL THEN array_to_string(parts, '/') END AS route,
    count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    count(DISTINCT endpoint) AS endpoints,
    (200000 * errors + requests) // (2 * requests) / 1000 AS error_rate_pct
FROM paths
GROUP BY 1
