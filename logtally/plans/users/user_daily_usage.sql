SELECT ts::DATE AS event_day, user_id,
    count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    sum(bytes)::BIGINT AS total_bytes, count(DISTINCT endpoint) AS endpoints,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM requests
GROUP BY 1, 2
