WITH careers AS (
    SELECT puuid, count(*) AS played, count(*) FILTER (win) AS won,
           (coalesce(sum(kills), 0) + coalesce(sum(assists), 0)) / greatest(sum(deaths), 1) AS kda,
           max(game_end_timestamp) AS last_game_end
    FROM kept_participants JOIN silver_matches USING (match_id)
    GROUP BY puuid
), mains AS (
    SELECT puuid, champion_id AS main_champion_id
    FROM kept_participants
    WHERE champion_id IS NOT NULL
    GROUP BY puuid, champion_id
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY count(*) DESC, champion_id) = 1
)
SELECT puuid, game_name, tag_line, summoner_level, tier, league_points,
       coalesce(played, 0) AS games, coalesce(won, 0) AS wins, kda, main_champion_id, last_game_end
FROM silver_league_entries
LEFT JOIN silver_accounts USING (puuid) LEFT JOIN silver_summoners USING (puuid)
LEFT JOIN careers USING (puuid) LEFT JOIN mains USING (puuid)
