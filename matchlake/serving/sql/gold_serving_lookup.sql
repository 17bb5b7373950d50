WITH shown AS (
    SELECT champion_a_id, champion_a_name, champion_b_id, champion_b_name, lane, interval_min,
           patch, tier, win_rate_a, sample_size
    FROM gold_matchup_aggregates
), top_patch_tier AS (
    SELECT patch, tier FROM shown GROUP BY ALL ORDER BY sum(sample_size) DESC, patch, tier LIMIT 1
), top_pair_lane AS (
    SELECT champion_a_id, champion_b_id, lane
    FROM shown
    WHERE champion_a_id IS NOT NULL AND champion_b_id IS NOT NULL
    GROUP BY ALL
    ORDER BY sum(sample_size) DESC, champion_a_id, champion_b_id, lane
    LIMIT 1
)
SELECT 'patch_tier' AS lookup, shown.* FROM shown NATURAL JOIN top_patch_tier
UNION ALL SELECT 'pair_lane', shown.* FROM shown NATURAL JOIN top_pair_lane
