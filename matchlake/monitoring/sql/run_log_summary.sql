SELECT file_path, count(*) AS lines, count(*) - count(entry) AS unreadable_lines,
       count(*) FILTER (severity = 'WARNING') AS warnings,
       count(*) FILTER (severity = 'ERROR') AS errors,
       coalesce(sum(try_cast(CASE event_type
           WHEN 'batch_written' THEN entry -> 'batch'
           WHEN 'silver_chunk_written' THEN entry -> 'chunk_rows' END AS BIGINT)), 0)::BIGINT
           AS rows_written,
       coalesce(sum(try_cast(entry -> 'wait_seconds' AS DOUBLE))
           FILTER (event_type = 'rate_limit.throttle'), 0) AS throttle_seconds,
       greatest(count(*) FILTER (event_type = 'stage_start')
           - count(*) FILTER (event_type = 'stage_complete'), 0) AS unfinished_stages,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM log_entries
GROUP BY file_path
