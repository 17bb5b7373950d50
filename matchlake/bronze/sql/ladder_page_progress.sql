WITH answers AS (
    SELECT region, split(path, '/')[6] AS queue, split(path, '/')[7] AS tier,
           try_cast(split(path, '=')[2] AS BIGINT) AS page, json_array_length(body) AS entries
    FROM accepted_responses
    WHERE path LIKE '/lol/league-exp/v4/entries/%/%/I?page=%' AND json_type(body) = 'ARRAY'
), ladders AS (
    SELECT region, queue, tier, list(DISTINCT page) AS answered,
           coalesce(list(page) FILTER (entries > 0), []) AS with_players
    FROM answers
    WHERE page > 0
    GROUP BY ALL
)
SELECT region, queue, tier, len(answered) AS pages,
       IF(list_contains(answered, stop), NULL, stop) AS next_page
FROM (
    SELECT *, [n FOR n IN range(1, len(answered) + 2) IF NOT list_contains(with_players, n)][1]
        AS stop
    FROM ladders
)
