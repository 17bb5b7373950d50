SELECT line_id, entry ->> 'run_id' AS run_id, entry ->> 'asset_name' AS asset_name,
       entry ->> 'endpoint' AS endpoint, severity, event_type, entry ->> 'message' AS message, ts
FROM log_entries
WHERE severity IN ('WARNING', 'ERROR')
