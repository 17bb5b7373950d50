WITH counts AS (
    SELECT 'matches' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_matches
    UNION ALL BY NAME
    SELECT 'match_teams' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_match_teams
    UNION ALL BY NAME
    SELECT 'match_teams_bans' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_match_teams_bans
    UNION ALL BY NAME
    SELECT 'match_teams_objectives' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_match_teams_objectives
    UNION ALL BY NAME
    SELECT 'match_timeline_frames' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_timeline_frames
    UNION ALL BY NAME
    SELECT 'match_timeline_participant_frames' AS table_name, count(*) AS row_count,
           count(COLUMNS(*))
    FROM silver_timeline_participant_frames
    UNION ALL BY NAME
    SELECT 'match_timeline_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_timeline_events
    UNION ALL BY NAME
    SELECT 'league_entries' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_league_entries
    UNION ALL BY NAME
    SELECT 'summoners' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_summoners
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_accounts
)
SELECT table_name, column_name, row_count,
       (row_count - filled) / nullif(row_count, 0) AS null_rate,
       coalesce(null_rate > 0.95, false) AS has_vanished
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
