SELECT id AS match_id,
       id IN (SELECT l.match_id FROM listed_match_ids l) AS is_listed,
       (SELECT count(*) FROM match_details_raw t WHERE t.match_id = id) AS detail_rows,
       (SELECT count(*) FROM match_timelines_raw t WHERE t.match_id = id) AS timeline_rows,
       id IN (SELECT m.match_id FROM silver_matches m) AS has_header,
       (SELECT count(*) FROM kept_participants t WHERE t.match_id = id) AS participants,
       (SELECT count(*) FROM silver_timeline_frames t WHERE t.match_id = id) AS frames,
       (SELECT count(*) FROM lane_pairs t WHERE t.match_id = id) AS matchups
FROM (
    SELECT match_id AS id FROM listed_match_ids
    UNION SELECT match_id FROM match_details_raw
    UNION SELECT match_id FROM match_timelines_raw
    UNION SELECT match_id FROM silver_matches
    UNION SELECT match_id FROM silver_timeline_frames
)
