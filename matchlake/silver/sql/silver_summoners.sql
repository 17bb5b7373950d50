SELECT profile ->> 'puuid' AS puuid,
       try_cast(regexp_extract(profile ->> 'profileIconId', '^-?\d+$') AS BIGINT)
           AS profile_icon_id,
       try_cast(regexp_extract(profile ->> 'revisionDate', '^-?\d+$') AS BIGINT) AS revision_date,
       try_cast(regexp_extract(profile ->> 'summonerLevel', '^-?\d+$') AS BIGINT) AS summoner_level
FROM (SELECT try_cast(raw_json AS JSON) AS profile, ingested_at, raw_json FROM summoners_raw)
WHERE puuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY ingested_at, raw_json) = 1
