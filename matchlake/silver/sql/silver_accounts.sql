SELECT account ->> 'puuid' AS puuid, account ->> 'gameName' AS game_name,
       account ->> 'tagLine' AS tag_line
FROM (SELECT try_cast(raw_json AS JSON) AS account, ingested_at, raw_json FROM accounts_raw)
WHERE puuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY ingested_at, raw_json) = 1
