SELECT user_id, count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    sum(bytes)::BIGINT AS total_bytes, min(ts) AS first_ts, max(ts) AS last_ts,
    max(if(delivered_at < TIMESTAMPTZ '2026-05-12 00:00:00+00', 1, 2)) AS last_run
FROM line_requests LEFT JOIN log_shards USING (shard_id)
GROUP BY user_id
