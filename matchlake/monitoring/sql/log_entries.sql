SELECT line_id, file_path, entry,
       try_cast(regexp_extract(entry ->> 'ts', '^.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' AS ts,
       entry ->> 'severity' AS severity, entry ->> 'event_type' AS event_type
FROM (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS entry
    FROM run_log_lines
)
