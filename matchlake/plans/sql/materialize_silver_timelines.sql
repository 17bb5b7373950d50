SELECT 'match_timeline_frames' AS table_name, count(*) AS row_count,
       count(DISTINCT match_id) AS match_count, max(frame_index) AS max_frame_index
FROM silver_timeline_frames
UNION ALL
SELECT 'match_timeline_participant_frames', count(*), count(DISTINCT match_id), max(frame_index)
FROM silver_timeline_participant_frames
UNION ALL
SELECT 'match_timeline_events', count(*), count(DISTINCT match_id), max(frame_index)
FROM silver_timeline_events
