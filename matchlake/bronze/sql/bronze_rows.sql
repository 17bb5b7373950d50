SELECT 'league_entries_raw' AS table_name, * RENAME puuid AS record_key FROM league_entries_raw
UNION ALL SELECT 'accounts_raw', * FROM accounts_raw
UNION ALL SELECT 'summoners_raw', * FROM summoners_raw
UNION ALL SELECT 'match_ids_raw', * FROM match_ids_raw
UNION ALL SELECT 'match_details_raw', * FROM match_details_raw
UNION ALL SELECT 'match_timelines_raw', * FROM match_timelines_raw
