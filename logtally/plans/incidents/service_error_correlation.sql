WITH rates AS (
    SELECT date_trunc('hour', ts) AS hour, service,
        count(*) FILTER (status >= 500) / count(*) AS rate
    FROM requests
    GROUP BY 1, 2
)
SELECT a.service AS service_a, b.service AS service_b, count(*) AS shared_hours,
    CASE
        WHEN count(DISTINCT a.rate) = 1 OR count(DISTINCT b.rate) = 1 THEN NULL
        WHEN abs(corr(a.rate, b.rate)) <= 1e-9 THEN 0
        ELSE corr(a.rate, b.rate)
    END AS correlation
FROM rates a JOIN rates b ON a.hour = b.hour AND a.service < b.service
GROUP BY 1, 2
