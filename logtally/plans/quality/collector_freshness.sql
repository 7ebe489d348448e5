SELECT ts::DATE AS event_day, collector, count(DISTINCT shard_id) AS shards, count(*) AS requests,
    avg(epoch_us(delivered_at) - epoch_us(ts)) / 60000000 AS mean_age_minutes,
    max(epoch_us(delivered_at) - epoch_us(ts)) / 60000000 AS max_age_minutes,
    max(delivered_at) AT TIME ZONE 'UTC' AS last_delivered_at
FROM line_requests LEFT JOIN log_shards USING (shard_id)
WHERE shard_id NOT IN (SELECT replaces_shard_id FROM log_shards WHERE replaces_shard_id IS NOT NULL)
GROUP BY 1, 2
