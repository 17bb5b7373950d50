SELECT
    (SELECT count(*) FROM lane_pairs) AS detail_rows,
    (SELECT count(*) FROM kept_participants WHERE coalesce(team_position, '') = '')
        AS filtered_rows,
    (SELECT count(DISTINCT match_id) FROM lane_pairs) AS unique_matches,
    (SELECT count(*) FROM (SELECT DISTINCT unnest([champion_a_id, champion_b_id]) FROM lane_pairs))
        AS unique_champions,
    (SELECT string_agg(DISTINCT lane, ', ' ORDER BY lane) FROM lane_pairs) AS lanes_covered,
    (SELECT count(*) FROM pair_intervals) AS interval_rows,
    (SELECT count(*) FROM pair_intervals WHERE total_gold_a IS NULL) AS missing_intervals,
    (SELECT array_to_string(list_sort(list(DISTINCT interval_min)), ', ') FROM pair_intervals)
        AS intervals_produced,
    count(*) AS aggregate_rows,
    count(DISTINCT (champion_a_id, champion_b_id)) AS unique_champion_pairs,
    string_agg(DISTINCT patch, ', ' ORDER BY patch) AS patches,
    string_agg(DISTINCT tier, ', ' ORDER BY tier) AS tiers,
    round_even(10 * sum(sample_size) / count(*), 0) / 10 AS avg_sample_size
FROM gold_matchup_aggregates
