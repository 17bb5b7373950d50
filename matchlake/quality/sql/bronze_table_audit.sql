WITH annotated AS (
    SELECT *, count(*) OVER same_key AS copies,
           count(DISTINCT md5(raw_json)) OVER same_key AS texts
    FROM bronze_rows
    WINDOW same_key AS (PARTITION BY table_name, region, record_key)
)
SELECT table_name, region, count(*) AS row_count, count(DISTINCT record_key) AS distinct_keys,
       count(DISTINCT record_key) FILTER (copies > 1) AS repeated_keys,
       count(DISTINCT record_key) FILTER (texts > 1) AS changed_keys,
       count(*) FILTER (NOT json_valid(raw_json)) AS invalid_rows,
       count(try_cast(raw_json AS JSON) ->> '$.status') AS error_rows,
       min(ingested_at) AT TIME ZONE 'UTC' AS first_ingested,
       max(ingested_at) AT TIME ZONE 'UTC' AS last_ingested
FROM annotated
GROUP BY table_name, region
