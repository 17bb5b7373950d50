WITH records AS (
    SELECT 'matchup_detail' AS table_name, list_value(*COLUMNS(*)) AS fields
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (left(win_a::VARCHAR, 1) AS win_a) FROM gold_matchup_detail)
    )
    UNION ALL
    SELECT 'matchup_intervals', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_matchup_intervals)
)
SELECT table_name, array_to_string([
    CASE WHEN regexp_matches(field, '[,"\n]') THEN '"' || replace(field, '"', '""') || '"'
         ELSE coalesce(field, '') END
    FOR field IN fields], ',') AS line
FROM records
