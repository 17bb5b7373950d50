WITH details AS (
    SELECT try_cast(raw_json AS JSON) AS item FROM match_details_raw WHERE json_valid(raw_json)
), timelines AS (
    SELECT try_cast(raw_json AS JSON) AS item FROM match_timelines_raw WHERE json_valid(raw_json)
), objects AS (
    SELECT 'detail' AS object_kind, item FROM details
    UNION ALL SELECT 'team', unnest(item -> '$.info.teams[*]') FROM details
    UNION ALL SELECT 'ban', unnest(item -> '$.info.teams[*].bans[*]') FROM details
    UNION ALL SELECT 'objective', unnest(item -> '$.info.teams[*].objectives.*') FROM details
    UNION ALL SELECT 'timeline', item FROM timelines
    UNION ALL SELECT 'frame', unnest(item -> '$.info.frames[*]') FROM timelines
    UNION ALL SELECT 'event', unnest(item -> '$.info.frames[*].events[*]') FROM timelines
    UNION ALL SELECT 'participant_frame', unnest(item -> '$.info.frames[*].participantFrames.*')
    FROM timelines
), rules AS (
    SELECT object_kind, unnest(fields) AS field
    FROM (VALUES
        ('detail', ['metadata.matchId', 'info.teams', 'info.participants']),
        ('team', ['teamId', 'win', 'bans', 'objectives']),
        ('ban', ['championId', 'pickTurn']),
        ('objective', ['first', 'kills']),
        ('timeline', ['metadata.matchId', 'info.frames']),
        ('frame', ['timestamp']),
        ('event', ['timestamp', 'type']),
        ('participant_frame', [
            'currentGold', 'goldPerSecond', 'jungleMinionsKilled', 'level', 'minionsKilled',
            'position.x', 'position.y', 'timeEnemySpentControlled', 'totalGold', 'xp'])
    ) required(object_kind, fields)
)
SELECT rules.object_kind, field, count(objects.object_kind) AS checked,
       count(objects.object_kind) - count(item ->> ('$.' || field)) AS missing
FROM rules LEFT JOIN objects ON objects.object_kind = rules.object_kind
GROUP BY rules.object_kind, field
