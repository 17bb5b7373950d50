SELECT match_id, ingested_at, unnest(frames) AS frame,
       generate_subscripts(frames, 1) - 1 AS frame_index
FROM (
    SELECT document ->> '$.metadata.matchId' AS match_id, ingested_at,
           document -> '$.info.frames[*]' AS frames
    FROM (SELECT try_cast(raw_json AS JSON) AS document, ingested_at FROM match_timelines_raw)
)
WHERE match_id IS NOT NULL
