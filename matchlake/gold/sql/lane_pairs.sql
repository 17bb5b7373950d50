SELECT match_id, a.champion_id AS champion_a_id, a.champion_name AS champion_a_name,
       b.champion_id AS champion_b_id, b.champion_name AS champion_b_name,
       team_position AS lane, a.win AS win_a,
       a.kills AS kills_a, b.kills AS kills_b, a.deaths AS deaths_a, b.deaths AS deaths_b,
       a.assists AS assists_a, b.assists AS assists_b,
       a.gold_earned AS gold_earned_a, b.gold_earned AS gold_earned_b,
       a.damage AS total_damage_dealt_to_champions_a, b.damage AS total_damage_dealt_to_champions_b,
       a.minions AS total_minions_killed_a, b.minions AS total_minions_killed_b,
       a.vision_score AS vision_score_a, b.vision_score AS vision_score_b,
       a.participant_id AS player_a, b.participant_id AS player_b
FROM kept_participants a JOIN kept_participants b USING (match_id, team_position)
WHERE a.team_id = 100 AND b.team_id = 200 AND team_position <> ''
