SELECT ts::DATE AS event_day, service, count(*) AS rated,
    count(*) FILTER (status < 500 AND latency_ms <= 250) AS satisfied,
    count(*) FILTER (status < 500 AND latency_ms > 250 AND latency_ms <= 1000) AS tolerating,
    (satisfied + tolerating / 2) / rated AS apdex
FROM requests
WHERE status >= 500 OR isfinite(latency_ms)
GROUP BY 1, 2
