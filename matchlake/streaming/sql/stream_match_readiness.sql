WITH details AS (
    SELECT match_id, min(ingested_at) AT TIME ZONE 'UTC' AS detail_at
    FROM match_details_raw
    WHERE match_id = (try_cast(raw_json AS JSON) ->> '$.metadata.matchId')
    GROUP BY match_id
), timelines AS (
    SELECT match_id, min(ingested_at) AT TIME ZONE 'UTC' AS timeline_at
    FROM match_timelines_raw
    WHERE match_id = (try_cast(raw_json AS JSON) ->> '$.metadata.matchId')
    GROUP BY match_id
)
SELECT match_id, detail_at, timeline_at,
       IF(detail_at IS NULL OR timeline_at IS NULL, NULL, greatest(detail_at, timeline_at))
           AS ready_at,
       CASE WHEN ready_at IS NOT NULL THEN 'ready' WHEN detail_at IS NULL THEN 'waiting_for_detail'
            ELSE 'waiting_for_timeline' END AS status
FROM details FULL JOIN timelines USING (match_id)
