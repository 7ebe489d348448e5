SELECT line_id, shard_id, outcome AS reason, raw_line
FROM classified_lines
WHERE outcome NOT IN ('ok', 'blank')
