SELECT document ->> '$.metadata.matchId' AS match_id, ingested_at, document
FROM (SELECT try_cast(raw_json AS JSON) AS document, ingested_at FROM match_details_raw)
WHERE match_id IS NOT NULL
