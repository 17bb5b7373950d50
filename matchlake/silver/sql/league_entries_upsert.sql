SELECT puuid, region, queue_type, tier, rank, league_points, wins, losses,
       min(ingested_at) OVER (PARTITION BY puuid) AT TIME ZONE 'UTC' AS first_seen,
       ingested_at AT TIME ZONE 'UTC' AS last_seen
FROM ladder_sightings
WHERE puuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY ingested_at DESC, raw_json, region) = 1
