SELECT element ->> '$' AS match_id, count(DISTINCT puuid) AS listing_players
FROM (SELECT puuid, unnest(try_cast(raw_json AS JSON) -> '$[*]') AS element FROM match_ids_raw)
WHERE json_type(element) = 'VARCHAR'
GROUP BY ALL
