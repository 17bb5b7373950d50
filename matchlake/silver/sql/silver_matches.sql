WITH texts AS (
    SELECT match_id, document ->> '$.metadata.dataVersion' AS data_version,
           document ->> '$.info.endOfGameResult' AS end_of_game_result,
           document ->> '$.info.gameCreation' AS game_creation,
           document ->> '$.info.gameDuration' AS game_duration,
           document ->> '$.info.gameEndTimestamp' AS game_end_timestamp,
           document ->> '$.info.gameId' AS game_id,
           document ->> '$.info.gameMode' AS game_mode,
           document ->> '$.info.gameName' AS game_name,
           document ->> '$.info.gameStartTimestamp' AS game_start_timestamp,
           document ->> '$.info.gameType' AS game_type,
           document ->> '$.info.gameVersion' AS game_version,
           document ->> '$.info.mapId' AS map_id,
           document ->> '$.info.platformId' AS platform_id,
           document ->> '$.info.queueId' AS queue_id,
           document ->> '$.info.tournamentCode' AS tournament_code
    FROM detail_documents
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at) = 1
)
SELECT * REPLACE (
    try_cast(regexp_extract(game_creation, '^-?\d+$') AS BIGINT) AS game_creation,
    try_cast(regexp_extract(game_duration, '^-?\d+$') AS BIGINT) AS game_duration,
    try_cast(regexp_extract(game_end_timestamp, '^-?\d+$') AS BIGINT) AS game_end_timestamp,
    try_cast(regexp_extract(game_id, '^-?\d+$') AS BIGINT) AS game_id,
    try_cast(regexp_extract(game_start_timestamp, '^-?\d+$') AS BIGINT) AS game_start_timestamp,
    try_cast(regexp_extract(map_id, '^-?\d+$') AS BIGINT) AS map_id,
    try_cast(regexp_extract(queue_id, '^-?\d+$') AS BIGINT) AS queue_id)
FROM texts
