SELECT patch, objective, take_no, count(*) AS matches, min(timestamp) AS earliest_ms,
       median(timestamp::DOUBLE) AS median_ms, avg(gap) AS avg_gap_ms
FROM (
    SELECT *, (row_number() OVER by_time)::INT AS take_no, timestamp - lag(timestamp) OVER by_time AS gap
    FROM (
        SELECT match_id, patch, timestamp,
               coalesce(IF(type = 'BUILDING_KILL', event_json ->> 'buildingType', event_json ->> 'monsterType'),
                        'UNKNOWN') AS objective
        FROM silver_timeline_events JOIN match_patches USING (match_id)
        WHERE type IN ('ELITE_MONSTER_KILL', 'BUILDING_KILL') AND timestamp IS NOT NULL AND queue_id = 420
    )
    WINDOW by_time AS (PARTITION BY match_id, objective ORDER BY timestamp)
)
GROUP BY ALL
