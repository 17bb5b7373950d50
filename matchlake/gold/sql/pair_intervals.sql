SELECT p.*, a.total_gold AS total_gold_a, b.total_gold AS total_gold_b, a.xp AS xp_a, b.xp AS xp_b,
       a.level AS level_a, b.level AS level_b,
       a.minions_killed AS minions_killed_a, b.minions_killed AS minions_killed_b,
       a.jungle_minions_killed AS jungle_minions_killed_a,
       b.jungle_minions_killed AS jungle_minions_killed_b,
       a.current_gold AS current_gold_a, b.current_gold AS current_gold_b
FROM (SELECT *, unnest([5, 10, 15, 20])::BIGINT AS interval_min FROM lane_pairs) p
LEFT JOIN nearest_frame_snapshots a
    ON a.match_id = p.match_id AND a.participant_id = player_a AND a.interval_min = p.interval_min
LEFT JOIN nearest_frame_snapshots b
    ON b.match_id = p.match_id AND b.participant_id = player_b AND b.interval_min = p.interval_min
WHERE EXISTS (SELECT 1 FROM timed_states)
