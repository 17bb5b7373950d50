SELECT champion_id, lane,
       (row_number() OVER (
           PARTITION BY champion_id, lane ORDER BY wins / games, games DESC, opponent_id))::INT
           AS place,
       opponent_id, games, wins, wins / games AS win_rate
FROM head_to_head
WHERE games >= 2
QUALIFY place <= 3
