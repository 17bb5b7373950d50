SELECT lane, interval_min, abs(total_gold_a - total_gold_b) // 500 * 500 AS lead_from,
       count(*) AS games,
       count(*) FILTER (IF(total_gold_a > total_gold_b, win_a, NOT win_a)) AS leader_wins,
       leader_wins / games AS leader_win_rate
FROM pair_intervals
WHERE win_a IS NOT NULL AND coalesce(total_gold_a - total_gold_b, 0) <> 0
GROUP BY 1, 2, 3
