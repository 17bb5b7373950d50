SELECT champion_a_id, champion_a_name, champion_b_id, champion_b_name, lane,
       interval_min, patch, tier,
       avg(COLUMNS('^(?:kills|deaths|assists|gold_e|total_dam|total_min|vision).*')::DOUBLE)
           AS "avg_\0",
       avg(COLUMNS('^(?:total_gold|xp|level|minions|jungle|current).*')::DOUBLE) AS "avg_\0",
       avg(win_a::DOUBLE) AS win_rate_a, count(*) AS sample_size
FROM pair_intervals JOIN match_patch_tier USING (match_id)
GROUP BY ALL
UNION ALL
SELECT * FROM matchup_aggregates_without_timelines WHERE NOT EXISTS (SELECT 1 FROM pair_intervals)
