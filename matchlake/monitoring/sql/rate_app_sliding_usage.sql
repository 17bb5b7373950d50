SELECT call_id, run_id, route, requested_at AT TIME ZONE 'UTC' AS requested_at,
       count(*) OVER (by_time RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS calls_1s,
       count(*) OVER (by_time RANGE BETWEEN 119999999 PRECEDING AND CURRENT ROW) AS calls_120s,
       calls_1s >= 16 OR calls_120s >= 80 AS near_limit
FROM distinct_calls
WINDOW by_time AS (PARTITION BY run_id, route ORDER BY epoch_us(requested_at))
