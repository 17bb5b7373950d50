WITH routed AS (
    SELECT *, unnest([
        ('accounts_raw', '^/riot/account/v1/accounts/by-puuid/([^/]+)$'),
        ('summoners_raw', '^/lol/summoner/v4/summoners/by-puuid/([^/]+)$'),
        ('match_ids_raw', '^/lol/match/v5/matches/by-puuid/([^/]+)/ids$'),
        ('match_details_raw', '^/lol/match/v5/matches/([^/]+)$'),
        ('match_timelines_raw', '^/lol/match/v5/matches/([^/]+)/timeline$')]) AS route
    FROM accepted_responses
)
SELECT route[1] AS table_name, regexp_extract(path, route[2], 1) AS record_key,
       body, status_code, region
FROM routed
WHERE regexp_matches(path, route[2])
QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at, response_id) = 1
