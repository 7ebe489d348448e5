SELECT count(outcome) AS physical_lines,
    count(*) FILTER (outcome = 'ok') AS rows_parsed,
    count(*) FILTER (outcome NOT IN ('ok', 'blank')) AS rows_rejected,
    count(*) FILTER (outcome = 'blank') AS skipped_by_reader,
    physical_lines - rows_parsed - rows_rejected - skipped_by_reader AS unaccounted,
    (200000 * (rows_rejected + skipped_by_reader) + physical_lines)
        // (2 * greatest(physical_lines, 1)) / 1000 AS reject_rate_pct
FROM classified_lines
