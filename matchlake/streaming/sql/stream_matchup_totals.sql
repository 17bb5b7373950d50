WITH first_players AS (
    SELECT match_id, (document -> '$.info.participants[*].participantId')::VARCHAR[] AS ids
    FROM detail_documents
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at) = 1
)
SELECT champion_a_id, champion_b_id, lane, patch, count(*) AS games, count(win_a) AS decided,
       count(*) FILTER (win_a) AS wins_a
FROM lane_pairs JOIN match_patches USING (match_id) JOIN first_players USING (match_id)
WHERE champion_a_id IS NOT NULL AND champion_b_id IS NOT NULL
  AND list_has_all(ids, [player_a::VARCHAR, player_b::VARCHAR])
GROUP BY ALL
