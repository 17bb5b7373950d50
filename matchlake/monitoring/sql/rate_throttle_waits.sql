SELECT call_id, method_key, window_seconds AS wait_seconds, scope, max_calls, used
FROM rate_header_usage
WHERE near_limit
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY window_seconds DESC, scope, window_no) = 1
