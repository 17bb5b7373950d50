SELECT map_id, floor(timestamp / 600000)::BIGINT * 10 AS minute_from,
       floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y,
       count(*) AS kills, count(*) FILTER (len(assist_ids) = 0) AS unassisted_kills,
       count(DISTINCT match_id) AS matches
FROM kill_events JOIN silver_matches USING (match_id)
WHERE map_id IS NOT NULL AND timestamp IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
