SELECT match_id, participant_id, team_id, puuid, riot_id_game_name, champion_id, team_position,
       win, kills, deaths, assists
FROM kept_participants
