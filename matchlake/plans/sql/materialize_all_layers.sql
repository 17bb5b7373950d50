SELECT table_name, row_count FROM materialize_silver_matches
UNION ALL SELECT table_name, row_count FROM materialize_silver_timelines
UNION ALL SELECT table_name, row_count FROM materialize_silver_league
UNION ALL SELECT 'matchup_detail', count(*) FROM lane_pairs
UNION ALL SELECT 'matchup_intervals', count(*) FROM pair_intervals
UNION ALL SELECT 'matchup_aggregates', count(*) FROM gold_matchup_aggregates
