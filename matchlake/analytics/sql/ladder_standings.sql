SELECT puuid, region, queue_type, tier, rank, league_points,
       rank() OVER (board ORDER BY tier_no, division_no, league_points DESC) AS standing,
       count(*) OVER board AS ladder_size
FROM (
    SELECT *, list_position(['I', 'II', 'III', 'IV'], rank) AS division_no,
           list_position(['CHALLENGER', 'GRANDMASTER', 'MASTER', 'DIAMOND', 'EMERALD', 'PLATINUM',
                          'GOLD', 'SILVER', 'BRONZE', 'IRON'], tier) AS tier_no
    FROM league_entries_upsert
)
WHERE queue_type IS NOT NULL AND league_points IS NOT NULL AND tier_no > 0 AND division_no > 0
WINDOW board AS (PARTITION BY region, queue_type)
