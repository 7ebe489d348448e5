WITH sightings AS (
    SELECT shard_id, count(*) OVER (PARTITION BY shard_id) AS valid_lines,
        first(shard_id) OVER (PARTITION BY raw_line ORDER BY delivered_at NULLS LAST, shard_id)
            AS first_shard_id
    FROM (SELECT DISTINCT shard_id, raw_line FROM classified_lines WHERE outcome = 'ok')
        LEFT JOIN log_shards USING (shard_id)
)
SELECT shard_id, first_shard_id, count(*) AS shared_lines, valid_lines,
    100 * count(*) / valid_lines AS shared_pct,
    replaces_shard_id IS NOT DISTINCT FROM first_shard_id AS declared
FROM sightings LEFT JOIN log_shards USING (shard_id)
WHERE shard_id <> first_shard_id
GROUP BY shard_id, first_shard_id, valid_lines, replaces_shard_id
