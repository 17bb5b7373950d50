SELECT match_id, team_id,
       CASE (team -> 'win')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS win,
       try_cast(regexp_extract(team -> '$.feats.EPIC_MONSTER_KILL.featState', '^-?\d+$') AS BIGINT)
           AS feat_epic_monster_kill,
       try_cast(regexp_extract(team -> '$.feats.FIRST_BLOOD.featState', '^-?\d+$') AS BIGINT)
           AS feat_first_blood,
       try_cast(regexp_extract(team -> '$.feats.FIRST_TURRET.featState', '^-?\d+$') AS BIGINT)
           AS feat_first_turret
FROM team_elements
QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY ingested_at, team_no) = 1
