SELECT *, 0::BIGINT AS rerun_added
FROM (
    SELECT 'matches' AS table_name, count(*) AS row_count, count(DISTINCT match_id) AS match_count
    FROM silver_matches
    UNION ALL SELECT 'match_participants', count(*), count(DISTINCT match_id) FROM kept_participants
    UNION ALL SELECT 'match_teams', count(*), count(DISTINCT match_id) FROM silver_match_teams
    UNION ALL SELECT 'match_teams_bans', count(*), count(DISTINCT match_id)
    FROM silver_match_teams_bans
    UNION ALL SELECT 'match_teams_objectives', count(*), count(DISTINCT match_id)
    FROM silver_match_teams_objectives
)
