WITH ladder AS (
    SELECT puuid FROM league_entries_raw UNION SELECT puuid FROM bronze_ingest_league_pages
), new_lists AS (
    SELECT unnest(try_cast(body AS JSON) -> '$[*]') AS element
    FROM first_answers
    WHERE table_name = 'match_ids_raw'
      AND record_key IN (SELECT puuid FROM ladder EXCEPT SELECT puuid FROM match_ids_raw)
), listed AS (
    SELECT match_id FROM listed_match_ids
    UNION SELECT element ->> '$' FROM new_lists WHERE json_type(element) = 'VARCHAR'
), wanted AS (
    SELECT unnest(['accounts_raw', 'summoners_raw', 'match_ids_raw']) AS table_name,
           puuid AS record_key
    FROM ladder
    UNION SELECT unnest(['match_details_raw', 'match_timelines_raw']), match_id FROM listed
), afterwards AS (
    SELECT * FROM bronze_stored_keys
    UNION SELECT 'league_entries_raw', puuid FROM ladder
    UNION (SELECT * FROM wanted INTERSECT SELECT table_name, record_key FROM first_answers)
), missing AS (
    SELECT * FROM wanted EXCEPT SELECT * FROM afterwards
)
SELECT name AS table_name,
       (SELECT count(*) FROM bronze_stored_keys WHERE table_name = name) AS keys_before,
       (SELECT count(*) FROM afterwards WHERE table_name = name) AS keys_after,
       (SELECT count(*) FROM missing WHERE table_name = name) AS keys_missing
FROM unnest(['league_entries_raw', 'accounts_raw', 'summoners_raw', 'match_ids_raw',
             'match_details_raw', 'match_timelines_raw']) names(name)
