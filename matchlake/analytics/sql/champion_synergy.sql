WITH members AS (
    SELECT DISTINCT match_id, team_id, champion_id, t.win
    FROM silver_match_teams t JOIN silver_matches USING (match_id)
    JOIN kept_participants USING (match_id, team_id)
    WHERE queue_id = 420 AND t.win IS NOT NULL
), rated AS (
    SELECT *, avg(win::DOUBLE) OVER (PARTITION BY champion_id) AS own_rate FROM members
)
SELECT low.champion_id AS champion_low_id, high.champion_id AS champion_high_id,
       count(*) AS games, count(*) FILTER (low.win) AS wins, wins / games AS win_rate,
       min((low.own_rate + high.own_rate) / 2) AS expected_win_rate
FROM rated low JOIN rated high USING (match_id, team_id)
WHERE low.champion_id < high.champion_id
GROUP BY 1, 2
HAVING games >= 2
