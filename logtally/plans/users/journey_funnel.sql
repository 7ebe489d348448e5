WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS resumes,
        dense_rank() OVER (PARTITION BY user_id ORDER BY ts, record_id) AS nth
    FROM requests
    WHERE user_id IS NOT NULL
),
visits AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY ts) AS visit,
        endpoint = '/v2/docks/nearby' AS try_1
    FROM marked
),
second AS (
    SELECT *, endpoint = '/v2/trips/start'
        AND nth > min(nth) FILTER (try_1 AND status < 400) OVER (PARTITION BY user_id, visit) AS try_2
    FROM visits
),
third AS (
    SELECT *, endpoint = '/v2/trips/finish'
        AND nth > min(nth) FILTER (try_2 AND status < 400) OVER (PARTITION BY user_id, visit) AS try_3
    FROM second
),
outcomes AS (
    SELECT min(ts)::DATE AS event_day, step, min(status) FILTER (is_try) AS best,
        max(status) FILTER (is_try) AS worst
    FROM (SELECT *, unnest([1, 2, 3]) AS step, unnest([try_1, try_2, try_3]) AS is_try FROM third)
    GROUP BY user_id, visit, step
)
SELECT event_day, step,
    ['/v2/docks/nearby', '/v2/trips/start', '/v2/trips/finish'][step] AS endpoint,
    count(best) AS tried, count(*) FILTER (best < 400) AS reached,
    count(*) FILTER (best >= 400 AND worst >= 500) AS lost_to_errors
FROM outcomes
GROUP BY event_day, step
