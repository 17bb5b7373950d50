SELECT run_id, route, window_start, count(*) AS calls,
       count(*) FILTER (status_code = 429) AS rejected, count(*) >= 80 AS near_limit
FROM (
    SELECT *, date_trunc('minute', requested_at AT TIME ZONE 'UTC') - to_minutes(unnest([0, 1]))
        AS window_start
    FROM distinct_calls
)
GROUP BY ALL
