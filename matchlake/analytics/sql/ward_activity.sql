WITH wards AS (
    SELECT match_id, type, timestamp, event_json ->> 'wardType' AS kind,
           IF(type = 'WARD_PLACED', event_json -> 'creatorId', event_json -> 'killerId') AS actor,
           try_cast(regexp_extract(actor, '^-?\d+$') AS BIGINT) AS participant_id
    FROM silver_timeline_events
    WHERE type IN ('WARD_PLACED', 'WARD_KILL') AND timestamp IS NOT NULL
)
SELECT coalesce(nullif(team_position, ''), 'UNKNOWN') AS team_position,
       coalesce(kind, 'UNKNOWN') AS ward_type, floor(timestamp / 300000)::BIGINT * 5 AS minute_from,
       count(*) FILTER (type = 'WARD_PLACED') AS placed,
       count(*) FILTER (type = 'WARD_KILL') AS destroyed
FROM wards LEFT JOIN kept_participants USING (match_id, participant_id)
GROUP BY 1, 2, 3
