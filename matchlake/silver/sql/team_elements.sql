SELECT *, try_cast(regexp_extract(team -> 'teamId', '^-?\d+$') AS BIGINT) AS team_id
FROM (
    SELECT match_id, ingested_at, unnest(teams) AS team, generate_subscripts(teams, 1) AS team_no
    FROM (SELECT *, document -> '$.info.teams[*]' AS teams FROM detail_documents)
)
WHERE team_id IS NOT NULL
