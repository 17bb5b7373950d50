WITH latest AS (
    SELECT k.match_id, k.frame_index, k.event_index, participant_id, total_gold, level
    FROM kill_events k JOIN timed_states s
      ON s.match_id = k.match_id AND participant_id IN (killer_id, victim_id)
     AND s.timestamp <= k.timestamp
    QUALIFY row_number() OVER (
        PARTITION BY k.match_id, k.frame_index, k.event_index, participant_id
        ORDER BY s.timestamp DESC, s.frame_index DESC) = 1
)
SELECT match_id, frame_index, event_index, timestamp, killer_id, victim_id,
       killer.total_gold AS killer_gold, killer.level AS killer_level,
       victim.total_gold AS victim_gold, victim.level AS victim_level
FROM kill_events
NATURAL LEFT JOIN (SELECT * RENAME participant_id AS killer_id FROM latest) killer
LEFT JOIN (SELECT * RENAME participant_id AS victim_id FROM latest) victim
    USING (match_id, frame_index, event_index, victim_id)
