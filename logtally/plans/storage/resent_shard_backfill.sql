WITH marked AS (
    SELECT *, replaces_shard_id IS NULL AS is_original,
        NOT EXISTS (FROM log_shards later WHERE later.replaces_shard_id = r.shard_id) AS stands
    FROM line_requests r LEFT JOIN log_shards USING (shard_id)
)
SELECT date_trunc('hour', ts) AS window_start, service,
    count(*) FILTER (stands) AS requests, count(*) FILTER (stands AND status >= 500) AS errors,
    (20000 * errors + requests) // (2 * requests) / 100 AS error_rate_pct,
    count(*) FILTER (is_original) AS requests_before
FROM marked
GROUP BY 1, 2
HAVING bool_or(stands)
