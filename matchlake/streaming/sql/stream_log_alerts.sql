SELECT run_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       count(*) FILTER (severity = 'ERROR') AS errors,
       count(*) FILTER (severity = 'WARNING') AS warnings, min(ts) AS first_ts
FROM run_log_incidents
WHERE run_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
HAVING errors >= 1 OR warnings >= 5
