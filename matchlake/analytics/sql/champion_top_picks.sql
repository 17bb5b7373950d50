SELECT (row_number() OVER (ORDER BY count(*) DESC, champion_name NULLS LAST))::INT AS place,
       champion_name, count(*) AS picks, count(*) / sum(count(*)) OVER () AS pick_share
FROM kept_participants
GROUP BY champion_name
QUALIFY place <= 10
