SELECT match_id, participant_id, frame_index, timestamp,
       total_gold, xp, level, minions_killed, jungle_minions_killed, current_gold
FROM silver_timeline_participant_frames JOIN silver_timeline_frames USING (match_id, frame_index)
