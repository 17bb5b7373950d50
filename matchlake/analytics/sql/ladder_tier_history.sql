WITH counted AS (
    SELECT * FROM ladder_sightings WHERE puuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY puuid, ingested_at ORDER BY raw_json) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY ingested_at)
            - row_number() OVER (PARTITION BY puuid, tier, rank ORDER BY ingested_at) AS island
    FROM counted
), periods AS (
    SELECT puuid, min(ingested_at) AS valid_from,
           lead(min(ingested_at)) OVER (PARTITION BY puuid ORDER BY min(ingested_at)) AS valid_to,
           tier, rank, count(*) AS sightings, last(league_points ORDER BY ingested_at) AS last_points
    FROM islands GROUP BY puuid, tier, rank, island
), played AS (
    SELECT puuid AS player, win, game_start_timestamp * 1000 AS started
    FROM kept_participants JOIN silver_matches USING (match_id) WHERE queue_id = 420
)
SELECT periods.*, count(player) AS games, count(*) FILTER (win) AS wins
FROM periods LEFT JOIN played ON player = puuid AND started >= epoch_us(valid_from)
    AND (valid_to IS NULL OR started < epoch_us(valid_to))
GROUP BY ALL
