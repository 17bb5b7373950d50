SELECT column_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(kind) AS filled_rows,
       count(kind) / (SELECT count(*) FROM kept_participants) AS fill_rate
FROM challenge_members
GROUP BY column_name
