SELECT match_id, participant_id,
       kills, count(*) FILTER (killer_id = participant_id) AS event_kills,
       deaths, count(*) FILTER (victim_id = participant_id) AS event_deaths,
       assists, count(*) FILTER (list_contains(assist_ids, participant_id)) AS event_assists
FROM kept_participants LEFT JOIN kill_events USING (match_id)
WHERE match_id IN (SELECT match_id FROM silver_timeline_frames)
GROUP BY match_id, participant_id, kills, deaths, assists
HAVING (kills, deaths, assists) IS DISTINCT FROM (event_kills, event_deaths, event_assists)
