WITH detail AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(COLUMNS('^(?:match_id|champion_._.*|lane)$')) AS "not_null:\0",
           count(*) FILTER (copies > 1) AS primary_key
    FROM (SELECT *, count(*) OVER (PARTITION BY match_id, lane) AS copies FROM lane_pairs)
), intervals AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(COLUMNS('^(?:match_id|champion_._.*|lane|interval_min)$'))
               AS "not_null:\0",
           count(*) FILTER (copies > 1) AS primary_key
    FROM (
        SELECT *, count(*) OVER (PARTITION BY match_id, lane, interval_min) AS copies
        FROM pair_intervals
    )
), aggregates AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(COLUMNS('^(?:champion_._.*|lane|interval_min|patch|tier)$'))
               AS "not_null:\0",
           count(champion_a_id + champion_b_id + interval_min) FILTER (copies > 1) AS primary_key
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY champion_a_id, champion_b_id, lane, interval_min, patch, tier) AS copies
        FROM gold_matchup_aggregates
    )
), counts AS (
    SELECT 'matchup_detail' AS table_name, * FROM detail
    UNION ALL BY NAME SELECT 'matchup_intervals' AS table_name, * FROM intervals
    UNION ALL BY NAME SELECT 'matchup_aggregates' AS table_name, * FROM aggregates
)
SELECT table_name, rule, checked_rows, bad_rows
FROM counts UNPIVOT (bad_rows FOR rule IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
