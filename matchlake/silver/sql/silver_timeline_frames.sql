SELECT match_id, frame_index,
       try_cast(regexp_extract(frame -> 'timestamp', '^-?\d+$') AS BIGINT) AS timestamp
FROM frame_elements
QUALIFY row_number() OVER (PARTITION BY match_id, frame_index ORDER BY ingested_at) = 1
