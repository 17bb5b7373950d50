WITH trades AS (
    SELECT match_id, participant_id, frame_index, event_index, type,
           try_cast(regexp_extract(event_json -> 'itemId', '^-?\d+$') AS BIGINT) AS item_id,
           lead(type) OVER in_order AS next_type,
           lead(event_json ->> 'beforeId') OVER in_order AS next_before_id
    FROM silver_timeline_events
    WHERE type IN ('ITEM_PURCHASED', 'ITEM_UNDO')
    WINDOW in_order AS (PARTITION BY match_id, participant_id ORDER BY frame_index, event_index)
), builds AS (
    SELECT match_id, participant_id,
           array_to_string(list(item_id ORDER BY frame_index, event_index)[:3], '>') AS build
    FROM trades
    WHERE type = 'ITEM_PURCHASED' AND item_id IS NOT NULL
      AND (next_type, next_before_id) IS DISTINCT FROM ('ITEM_UNDO', item_id::VARCHAR)
    GROUP BY match_id, participant_id
    HAVING count(*) >= 3
)
SELECT champion_id,
       (row_number() OVER (PARTITION BY champion_id ORDER BY count(*) DESC, build))::INT AS place,
       build, count(*) AS games, avg(win::DOUBLE) AS win_rate
FROM builds JOIN kept_participants USING (match_id, participant_id)
WHERE champion_id IS NOT NULL
GROUP BY champion_id, build
QUALIFY place <= 3
