SELECT champion_a_id, champion_a_name, champion_b_id, champion_b_name, lane,
       NULL::BIGINT AS interval_min, patch, tier,
       avg(COLUMNS('^(?:kills|deaths|assists|gold_e|total_dam|total_min|vision).*')::DOUBLE)
           AS "avg_\0",
       NULL::DOUBLE AS avg_total_gold_a, NULL::DOUBLE AS avg_total_gold_b,
       NULL::DOUBLE AS avg_xp_a, NULL::DOUBLE AS avg_xp_b,
       NULL::DOUBLE AS avg_level_a, NULL::DOUBLE AS avg_level_b,
       NULL::DOUBLE AS avg_minions_killed_a, NULL::DOUBLE AS avg_minions_killed_b,
       NULL::DOUBLE AS avg_jungle_minions_killed_a, NULL::DOUBLE AS avg_jungle_minions_killed_b,
       NULL::DOUBLE AS avg_current_gold_a, NULL::DOUBLE AS avg_current_gold_b,
       avg(win_a::DOUBLE) AS win_rate_a, count(*) AS sample_size
FROM lane_pairs JOIN match_patch_tier USING (match_id)
GROUP BY ALL
