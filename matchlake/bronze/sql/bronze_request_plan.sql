WITH mentions AS (
    SELECT 'player' AS kind, puuid AS record_key, ingested_at, region FROM league_entries_raw
    UNION ALL
    SELECT 'match', unnest(try_cast(raw_json AS JSON) ->> '$[*]'), ingested_at, region
    FROM match_ids_raw
), homes AS (
    SELECT kind, record_key, first(region ORDER BY ingested_at, region) AS region
    FROM mentions
    GROUP BY ALL
), routes(code, platform, continent) AS (
    VALUES ('br', 'br1', 'americas'), ('eune', 'eun1', 'europe'), ('euw', 'euw1', 'europe'),
           ('jp', 'jp1', 'asia'), ('kr', 'kr', 'asia'), ('la1', 'la1', 'americas'),
           ('la2', 'la2', 'americas'), ('na', 'na1', 'americas'), ('oce', 'oc1', 'sea'),
           ('ph', 'ph2', 'sea'), ('ru', 'ru', 'europe'), ('sg', 'sg2', 'sea'), ('th', 'th2', 'sea'),
           ('tr', 'tr1', 'europe'), ('tw', 'tw2', 'sea'), ('vn', 'vn2', 'sea')
)
SELECT table_name, record_key, region,
       IF(table_name = 'summoners_raw', platform, continent) AS route,
       format(CASE table_name
           WHEN 'accounts_raw' THEN '/riot/account/v1/accounts/by-puuid/{}'
           WHEN 'summoners_raw' THEN '/lol/summoner/v4/summoners/by-puuid/{}'
           WHEN 'match_ids_raw' THEN '/lol/match/v5/matches/by-puuid/{}/ids'
           WHEN 'match_details_raw' THEN '/lol/match/v5/matches/{}'
           ELSE '/lol/match/v5/matches/{}/timeline' END, record_key) AS path
FROM bronze_fetch_backlog JOIN homes USING (record_key) LEFT JOIN routes ON code = lower(region)
WHERE (kind = 'match') = (table_name IN ('match_details_raw', 'match_timelines_raw'))
