WITH typed AS (
    SELECT coalesce(type, 'UNKNOWN') AS event_type, event_json,
           count(*) OVER (PARTITION BY coalesce(type, 'UNKNOWN')) AS type_events
    FROM silver_timeline_events
)
SELECT event_type, field, count(*) AS present, type_events, count(*) / type_events AS share
FROM (SELECT *, unnest(list_distinct(json_keys(try_cast(event_json AS JSON)))) AS field FROM typed)
GROUP BY event_type, field, type_events
