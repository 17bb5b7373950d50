SELECT lane, champion_id, opponent_id, count(*) AS games, count(*) FILTER (won) AS wins
FROM (
    SELECT lane, champion_a_id AS champion_id, champion_b_id AS opponent_id, win_a AS won
    FROM lane_pairs
    UNION ALL SELECT lane, champion_b_id, champion_a_id, NOT win_a FROM lane_pairs
)
WHERE won IS NOT NULL AND champion_id <> opponent_id
GROUP BY ALL
