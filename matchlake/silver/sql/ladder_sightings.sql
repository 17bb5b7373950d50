SELECT entry ->> 'puuid' AS puuid, entry ->> 'leagueId' AS league_id,
       entry ->> 'queueType' AS queue_type, entry ->> 'tier' AS tier, entry ->> 'rank' AS rank,
       try_cast(regexp_extract(entry ->> 'leaguePoints', '^-?\d+$') AS BIGINT) AS league_points,
       try_cast(regexp_extract(entry ->> 'wins', '^-?\d+$') AS BIGINT) AS wins,
       try_cast(regexp_extract(entry ->> 'losses', '^-?\d+$') AS BIGINT) AS losses,
       (entry ->> 'veteran') = 'true' AS is_veteran,
       (entry ->> 'inactive') = 'true' AS is_inactive,
       (entry ->> 'freshBlood') = 'true' AS is_fresh_blood,
       (entry ->> 'hotStreak') = 'true' AS is_hot_streak,
       ingested_at, raw_json, region
FROM (SELECT try_cast(raw_json AS JSON) AS entry, * EXCLUDE puuid FROM league_entries_raw)
