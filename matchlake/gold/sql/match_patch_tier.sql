WITH votes AS (
    SELECT match_id, coalesce(tier, 'UNKNOWN') AS tier, count(*) AS votes
    FROM kept_participants LEFT JOIN silver_league_entries USING (puuid)
    GROUP BY 1, 2
)
SELECT match_id, patch, coalesce(first(tier ORDER BY votes DESC, tier), 'UNKNOWN') AS tier,
       coalesce(max(votes), 0) AS tier_votes, coalesce(sum(votes), 0)::BIGINT AS participants
FROM match_patches LEFT JOIN votes USING (match_id)
GROUP BY match_id, patch
