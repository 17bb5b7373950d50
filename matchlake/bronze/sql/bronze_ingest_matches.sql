SELECT table_name, record_key AS match_id, length(body) AS raw_length, status_code, region
FROM first_answers JOIN bronze_fetch_backlog USING (table_name, record_key)
WHERE table_name IN ('match_details_raw', 'match_timelines_raw')
