WITH players AS (
    SELECT match_id, participant_id, team_id, count(*) OVER (PARTITION BY match_id) AS everyone
    FROM kept_participants
    WHERE team_id IN (100, 200)
), leads AS (
    SELECT match_id, frame_index, sum(IF(team_id = 100, total_gold, -total_gold))::BIGINT AS lead
    FROM players JOIN timed_states USING (match_id, participant_id)
    GROUP BY match_id, frame_index
    HAVING count(total_gold) = max(everyone) AND count(DISTINCT team_id) = 2
), courses AS (
    SELECT match_id, count(*) AS frames, greatest(max(lead), 0) AS max_lead_a,
           greatest(-min(lead), 0) AS max_lead_b, last(lead ORDER BY frame_index) AS final_lead,
           string_agg(['-', '', '+'][sign(lead) + 2], '' ORDER BY frame_index) AS signs
    FROM leads
    GROUP BY match_id
)
SELECT c.* EXCLUDE signs, greatest(len(regexp_extract_all(signs, '\++|-+')) - 1, 0) AS lead_changes,
       CASE win WHEN true THEN max_lead_b WHEN false THEN max_lead_a END AS winner_deficit
FROM courses c LEFT JOIN silver_match_teams t ON t.match_id = c.match_id AND team_id = 100
