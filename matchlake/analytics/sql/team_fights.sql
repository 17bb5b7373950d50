WITH starts AS (
    SELECT match_id, timestamp AS start_ms
    FROM kill_events
    WHERE timestamp IS NOT NULL
    QUALIFY coalesce(
        timestamp - lag(timestamp) OVER (PARTITION BY match_id ORDER BY timestamp) > 15000, true)
)
SELECT k.match_id, (row_number() OVER (PARTITION BY k.match_id ORDER BY start_ms))::INT AS fight_no,
       start_ms, max(timestamp) AS end_ms, count(*) AS kills,
       len([id FOR id IN list_distinct(flatten(list([killer_id, victim_id] || assist_ids)))
           IF id > 0]) AS players
FROM kill_events k ASOF JOIN starts s ON s.match_id = k.match_id AND timestamp >= start_ms
GROUP BY k.match_id, start_ms
HAVING count(*) >= 3
