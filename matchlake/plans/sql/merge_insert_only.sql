WITH first_load AS (
    SELECT puuid, tier, league_points, wins, 1 AS load_no
    FROM ladder_sightings
    WHERE ingested_at < TIMESTAMPTZ '2025-03-15 00:00:00+00'
)
SELECT * FROM first_load
UNION ALL
SELECT puuid, tier, league_points, wins, 2 FROM ladder_sightings ANTI JOIN first_load USING (puuid)
