(
    SELECT unnest(['accounts_raw', 'summoners_raw', 'match_ids_raw']) AS table_name,
           puuid AS record_key
    FROM league_entries_raw
    UNION
    SELECT unnest(['match_details_raw', 'match_timelines_raw']), match_id FROM listed_match_ids
)
EXCEPT SELECT * FROM bronze_stored_keys
