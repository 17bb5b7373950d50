WITH patches AS (
    SELECT patch, lag(patch) OVER (ORDER BY split(patch, '.')::HUGEINT[], patch) AS previous_patch
    FROM champion_patch_rates
    WHERE regexp_full_match(patch, '\d+\.\d+')
    GROUP BY patch
)
SELECT now.patch, now.champion_id, previous_patch, now.picks, earlier.picks AS previous_picks,
       now.pick_rate - earlier.pick_rate AS pick_rate_change,
       now.win_rate - earlier.win_rate AS win_rate_change
FROM champion_patch_rates now JOIN patches USING (patch)
JOIN champion_patch_rates earlier
  ON earlier.patch = previous_patch AND earlier.champion_id = now.champion_id
WHERE win_rate_change IS NOT NULL
