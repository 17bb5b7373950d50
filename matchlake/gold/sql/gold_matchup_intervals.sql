SELECT match_id, champion_a_id, champion_a_name, champion_b_id, champion_b_name, lane, interval_min,
       COLUMNS('^(total_gold|xp|level|minions_killed|jungle_minions_killed|current_gold)_')
FROM pair_intervals
