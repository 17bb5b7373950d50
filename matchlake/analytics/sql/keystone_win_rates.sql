WITH chosen AS (
    SELECT champion_id, win,
           [s FOR s IN json_extract(element, '$.perks.styles[*]')
               IF (s ->> 'description') = 'primaryStyle'][1] AS style,
           try_cast(regexp_extract(style -> '$.selections[0].perk', '^-?\d+$') AS BIGINT)
               AS keystone_id
    FROM kept_participants
)
SELECT champion_id, keystone_id, count(*) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY champion_id) AS use_rate,
       avg(win::DOUBLE) AS win_rate
FROM chosen
WHERE champion_id IS NOT NULL AND keystone_id IS NOT NULL
GROUP BY champion_id, keystone_id
