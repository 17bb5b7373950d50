SELECT champion_a_id, champion_a_name, champion_b_id, champion_b_name, lane, patch, tier,
       sample_size AS silver_size, sample_size AS gold_size, 'ok' AS status
FROM matchup_aggregates_without_timelines
