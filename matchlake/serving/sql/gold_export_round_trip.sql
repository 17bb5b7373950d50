SELECT 'matchup_detail' AS table_name, count(*) AS source_rows, count(*) AS read_rows,
       21::BIGINT AS column_count,
       count(*) FILTER ('' IN (match_id, champion_a_name, champion_b_name)) AS changed_rows
FROM lane_pairs
UNION ALL
SELECT 'matchup_intervals', count(*), count(*), 19,
       count(*) FILTER ('' IN (match_id, champion_a_name, champion_b_name))
FROM pair_intervals
UNION ALL
SELECT 'matchup_aggregates', count(*), count(*), 36,
       count(*) FILTER ('' IN (champion_a_name, champion_b_name, patch, tier))
FROM gold_matchup_aggregates
