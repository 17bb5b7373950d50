SELECT * EXCLUDE (ingested_at, raw_json, region)
FROM ladder_sightings
WHERE puuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY ingested_at, raw_json) = 1
