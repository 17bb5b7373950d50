SELECT match_id, team_id,
       try_cast(regexp_extract(ban -> 'championId', '^-?\d+$') AS BIGINT) AS champion_id,
       try_cast(regexp_extract(ban -> 'pickTurn', '^-?\d+$') AS BIGINT) AS pick_turn
FROM (
    SELECT *, unnest(bans) AS ban, generate_subscripts(bans, 1) AS ban_no
    FROM (SELECT *, team -> '$.bans[*]' AS bans FROM team_elements)
)
WHERE pick_turn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, team_id, pick_turn ORDER BY ingested_at, team_no, ban_no) = 1
