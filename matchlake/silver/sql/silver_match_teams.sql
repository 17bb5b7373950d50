SELECT match_id, team_id,
       CASE (team -> 'win')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS win
FROM team_elements
QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY ingested_at, team_no) = 1
