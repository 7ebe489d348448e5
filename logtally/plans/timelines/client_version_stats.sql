WITH clients AS (
    SELECT *, regexp_extract(user_agent, '^ *([^ /]*)/?([^ ]*)', ['name', 'release']) AS part,
        translate(part['name'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM requests
)
SELECT CASE WHEN name NOT IN ('', '-') THEN name END AS family,
    CASE WHEN name NOT IN ('', '-') THEN nullif(part['release'], '') END AS version,
    count(*) AS requests,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(DISTINCT user_id) AS users
FROM clients
GROUP BY 1, 2
