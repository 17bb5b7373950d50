-- The winning element of each participant, and the columns that the reports use.
SELECT match_id, p AS element,
       try_cast(regexp_extract(p -> 'participantId', '^-?\d+$') AS BIGINT) AS participant_id,
       try_cast(regexp_extract(p -> 'teamId', '^-?\d+$') AS BIGINT) AS team_id,
       try_cast(regexp_extract(p -> 'championId', '^-?\d+$') AS BIGINT) AS champion_id,
       p ->> 'championName' AS champion_name,
       p ->> 'puuid' AS puuid,
       p ->> 'riotIdGameName' AS riot_id_game_name,
       p ->> 'teamPosition' AS team_position,
       CASE (p -> 'win')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS win,
       try_cast(regexp_extract(p -> 'kills', '^-?\d+$') AS BIGINT) AS kills,
       try_cast(regexp_extract(p -> 'deaths', '^-?\d+$') AS BIGINT) AS deaths,
       try_cast(regexp_extract(p -> 'assists', '^-?\d+$') AS BIGINT) AS assists,
       try_cast(regexp_extract(p -> 'goldEarned', '^-?\d+$') AS BIGINT) AS gold_earned,
       try_cast(regexp_extract(p -> 'totalDamageDealtToChampions', '^-?\d+$') AS BIGINT) AS damage,
       try_cast(regexp_extract(p -> 'totalMinionsKilled', '^-?\d+$') AS BIGINT) AS minions,
       try_cast(regexp_extract(p -> 'visionScore', '^-?\d+$') AS BIGINT) AS vision_score
FROM (
    SELECT match_id, ingested_at, unnest(players) AS p, generate_subscripts(players, 1) AS place
    FROM (SELECT *, document -> '$.info.participants[*]' AS players FROM detail_documents)
)
WHERE participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, participant_id ORDER BY ingested_at, place) = 1
