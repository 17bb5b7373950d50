SELECT match_id, frame_index, event_index, timestamp,
       try_cast(regexp_extract(event_json -> 'killerId', '^-?\d+$') AS BIGINT) AS killer_id,
       try_cast(regexp_extract(event_json -> 'victimId', '^-?\d+$') AS BIGINT) AS victim_id,
       try_cast(regexp_extract(event_json -> '$.position.x', '^-?\d+$') AS BIGINT) AS x,
       try_cast(regexp_extract(event_json -> '$.position.y', '^-?\d+$') AS BIGINT) AS y,
       [try_cast(regexp_extract(id, '^-?\d+$') AS BIGINT)
           FOR id IN json_extract(event_json, '$.assistingParticipantIds[*]')] AS assist_ids
FROM silver_timeline_events
WHERE type = 'CHAMPION_KILL'
