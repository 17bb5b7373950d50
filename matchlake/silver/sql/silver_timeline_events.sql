SELECT match_id, frame_index, event_index,
       try_cast(regexp_extract(event -> 'timestamp', '^-?\d+$') AS BIGINT) AS timestamp,
       try_cast(regexp_extract(event -> 'realTimestamp', '^-?\d+$') AS BIGINT) AS real_timestamp,
       event ->> 'type' AS type,
       try_cast(regexp_extract(event -> 'participantId', '^-?\d+$') AS BIGINT) AS participant_id,
       event ->> '$' AS event_json
FROM (
    SELECT match_id, frame_index, ingested_at, unnest(events) AS event,
           generate_subscripts(events, 1) - 1 AS event_index
    FROM (SELECT *, frame -> '$.events[*]' AS events FROM frame_elements)
)
QUALIFY row_number() OVER (PARTITION BY match_id, frame_index, event_index ORDER BY ingested_at) = 1
