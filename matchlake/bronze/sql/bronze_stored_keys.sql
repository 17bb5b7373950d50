SELECT 'league_entries_raw' AS table_name, puuid AS record_key FROM league_entries_raw
UNION SELECT 'accounts_raw', puuid FROM accounts_raw
UNION SELECT 'summoners_raw', puuid FROM summoners_raw
UNION SELECT 'match_ids_raw', puuid FROM match_ids_raw
UNION SELECT 'match_details_raw', match_id FROM match_details_raw
UNION SELECT 'match_timelines_raw', match_id FROM match_timelines_raw
