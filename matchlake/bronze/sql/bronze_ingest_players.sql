SELECT table_name, record_key AS puuid, body AS raw_json, status_code, region
FROM first_answers JOIN bronze_fetch_backlog USING (table_name, record_key)
WHERE table_name IN ('accounts_raw', 'summoners_raw', 'match_ids_raw')
