SELECT match_id, participant_id, interval_min, frame_index, timestamp,
       abs(timestamp - interval_min * 60000) AS distance_ms,
       total_gold, xp, level, minions_killed, jungle_minions_killed, current_gold
FROM (SELECT *, unnest([5, 10, 15, 20])::BIGINT AS interval_min FROM timed_states)
WHERE timestamp > 0 AND distance_ms <= 120000
QUALIFY row_number() OVER (
    PARTITION BY match_id, participant_id, interval_min
    ORDER BY distance_ms, timestamp, frame_index) = 1
