SELECT match_id, team_id,
       lower(name[1] || regexp_replace(name[2:], '([A-Z])', '_\1', 'g')) AS objective_name,
       CASE (objective -> 'first')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_first,
       try_cast(regexp_extract(objective -> 'kills', '^-?\d+$') AS BIGINT) AS kills
FROM (
    SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS member_no,
           unnest(team -> '$.objectives.*') AS objective
    FROM (SELECT *, json_keys(team, '$.objectives') AS names FROM team_elements)
)
QUALIFY row_number() OVER (
    PARTITION BY match_id, team_id, objective_name ORDER BY ingested_at, team_no, member_no) = 1
