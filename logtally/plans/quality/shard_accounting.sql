SELECT shard_id, file_name, count(outcome) AS physical_lines,
    count(*) FILTER (outcome = 'ok') AS rows_parsed,
    count(*) FILTER (outcome NOT IN ('ok', 'blank')) AS rows_rejected,
    count(*) FILTER (outcome = 'blank') AS skipped_by_reader,
    (200000 * (rows_rejected + skipped_by_reader) + physical_lines)
        // (2 * greatest(physical_lines, 1)) / 1000 AS reject_rate_pct,
    min(ts) FILTER (outcome = 'ok') AS first_ts,
    max(ts) FILTER (outcome = 'ok') AS last_ts
FROM log_shards FULL JOIN classified_lines USING (shard_id)
GROUP BY shard_id, file_name
