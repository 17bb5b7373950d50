SELECT element ->> '$.puuid' AS puuid, element::VARCHAR AS raw_json, path AS endpoint,
       status_code, region
FROM (
    SELECT unnest(try_cast(body AS JSON) -> '$[*]') AS element, path, status_code, region
    FROM accepted_responses
    WHERE starts_with(path, '/lol/league-exp/v4/entries/')
)
WHERE puuid IS NOT NULL AND puuid NOT IN (SELECT stored.puuid FROM league_entries_raw stored)
