WITH calendars AS (
    SELECT user_id, list(DISTINCT ts::DATE) AS active_days FROM requests GROUP BY user_id
)
SELECT ts::DATE AS event_day, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (ts::DATE = list_min(active_days)) AS new_users,
    count(DISTINCT user_id) FILTER (list_contains(active_days, ts::DATE - 1)) AS returning_users,
    count(DISTINCT user_id) FILTER (status >= 500) AS users_with_errors
FROM requests JOIN calendars USING (user_id)
GROUP BY 1
