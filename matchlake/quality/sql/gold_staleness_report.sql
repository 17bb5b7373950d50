-- A key's winning row is its earliest, so silver at the cut-off is today's rows known by then.
WITH early_keys AS (
    SELECT match_id, unnest(document -> '$.info.participants[*].participantId') AS id
    FROM detail_documents
    WHERE ingested_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
), early_players AS (
    SELECT * FROM kept_participants p
    SEMI JOIN early_keys k ON k.match_id = p.match_id AND id::VARCHAR = participant_id::VARCHAR
), early_ladder AS (
    SELECT * FROM silver_league_entries
    WHERE puuid IN (SELECT puuid FROM league_entries_upsert WHERE first_seen < '2025-04-01')
), early_tiers AS (
    SELECT match_id, coalesce(tier, 'UNKNOWN') AS voted
    FROM early_players LEFT JOIN early_ladder USING (puuid)
    GROUP BY match_id, voted
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, voted) = 1
), games AS (
    SELECT champion_a_id, champion_a_name, champion_b_id, champion_b_name, lane, patch, tier,
           'silver' AS side
    FROM lane_pairs JOIN match_patch_tier USING (match_id)
    UNION ALL
    SELECT a.champion_id, a.champion_name, b.champion_id, b.champion_name, team_position, patch,
           voted, 'gold'
    FROM early_players a JOIN early_players b USING (match_id, team_position)
    JOIN match_patches USING (match_id) JOIN early_tiers USING (match_id)
    WHERE a.team_id = 100 AND b.team_id = 200 AND team_position <> ''
), sizes AS (
    SELECT * EXCLUDE side, nullif(count(*) FILTER (side = 'silver'), 0) AS silver_size,
           nullif(count(*) FILTER (side = 'gold'), 0) AS gold_size
    FROM games
    GROUP BY ALL
)
SELECT *, CASE WHEN gold_size IS NULL THEN 'missing' WHEN silver_size IS NULL THEN 'extra'
               ELSE 'different' END AS status
FROM sizes
WHERE silver_size IS DISTINCT FROM gold_size
