SELECT patch, tier, objective_name, count(*) AS teams, count(*) FILTER (win) AS wins,
       wins / teams AS win_rate, avg(kills::DOUBLE) AS avg_kills
FROM silver_match_teams_objectives JOIN silver_match_teams USING (match_id, team_id)
JOIN silver_matches USING (match_id) JOIN match_patch_tier USING (match_id)
WHERE is_first AND win IS NOT NULL AND queue_id = 420
GROUP BY 1, 2, 3
