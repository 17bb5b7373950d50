SELECT champion_a_id, champion_b_id, lane, interval_min, count(*) AS sample_size,
       avg(win_a::DOUBLE) AS win_rate_a,
       avg(COLUMNS('^(?:total_gold|xp|minions_killed)_[ab]$')::DOUBLE) AS "avg_\0"
FROM pair_intervals
GROUP BY ALL
HAVING count(*) >= 2
