SELECT table_name, record_key, count(*) AS copies
FROM (SELECT *, try_cast(raw_json AS JSON) AS document FROM bronze_rows)
GROUP BY table_name, record_key
HAVING count(CASE
    WHEN table_name = 'match_ids_raw' THEN IF(json_type(document) = 'ARRAY', 'list', NULL)
    WHEN table_name LIKE 'match%' THEN document ->> '$.metadata.matchId'
    ELSE document ->> '$.puuid' END) = 0
