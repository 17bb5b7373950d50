WITH headers AS (
    SELECT call_id, method_key, unnest(['app', 'method']) AS scope,
           unnest([app_limit, method_limit]) AS limits, unnest([app_count, method_count]) AS counts
    FROM distinct_calls
), entries AS (
    SELECT *,
           [e FOR e IN split(limits, ',')
               IF regexp_full_match(e, ' *\+?0*[1-9]\d* *: *\+?0*[1-9]\d* *')] AS valid_limits,
           [e FOR e IN split(counts, ',')
               IF regexp_full_match(e, ' *[+-]?\d+ *:[^:]*')] AS valid_counts
    FROM headers
)
SELECT call_id, scope, window_no::INT AS window_no, method_key,
       split_part(entry, ':', 1)::BIGINT AS max_calls,
       split_part(entry, ':', 2)::BIGINT AS window_seconds,
       coalesce(split(valid_counts[window_no], ':')[1]::BIGINT, 0) AS used,
       used / max_calls AS usage, usage >= 0.8 AS near_limit
FROM (
    SELECT *, unnest(valid_limits) AS entry, generate_subscripts(valid_limits, 1) AS window_no
    FROM entries
)
