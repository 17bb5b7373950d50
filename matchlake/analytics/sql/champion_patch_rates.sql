WITH ranked AS (
    SELECT match_id, patch, count(*) OVER (PARTITION BY patch) AS patch_matches
    FROM match_patches
    WHERE queue_id = 420
), picked AS (
    SELECT patch, champion_id, patch_matches, count(*) AS times, avg(win::DOUBLE) AS win_rate
    FROM ranked JOIN kept_participants USING (match_id)
    GROUP BY ALL
), banned AS (
    SELECT patch, champion_id, patch_matches, count(DISTINCT match_id) AS times
    FROM ranked JOIN silver_match_teams_bans USING (match_id)
    GROUP BY ALL
)
SELECT patch, champion_id, patch_matches,
       coalesce(picked.times, 0) AS picks, coalesce(banned.times, 0) AS bans,
       picks / patch_matches AS pick_rate, bans / patch_matches AS ban_rate, win_rate
FROM picked FULL JOIN banned USING (patch, champion_id, patch_matches)
WHERE champion_id > 0
