WITH announced AS (
    SELECT DISTINCT call_id, max_calls, window_seconds FROM rate_header_usage WHERE scope = 'method'
), loads AS (
    SELECT c.call_id, c.run_id, c.route, c.method_key, max_calls, window_seconds, count(*) AS used
    FROM announced JOIN distinct_calls c USING (call_id)
    JOIN distinct_calls o
      ON o.run_id = c.run_id AND o.route = c.route AND o.method_key = c.method_key
     AND o.requested_at <= c.requested_at
     AND epoch_us(o.requested_at) > epoch_us(c.requested_at) - window_seconds::HUGEINT * 1000000
    GROUP BY ALL
)
SELECT run_id, route, method_key, max_calls, window_seconds, count(*) AS calls,
       max(used) AS peak_load, count(*) FILTER (5 * used >= 4 * max_calls) AS near_limit_calls
FROM loads
GROUP BY ALL
