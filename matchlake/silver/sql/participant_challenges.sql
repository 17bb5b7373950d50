SELECT match_id, participant_id, column_name,
       CASE WHEN kind <> 'array<bigint>' THEN try_cast(value AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'array<bigint>' THEN try_cast(value AS BIGINT[]) END AS list_value
FROM challenge_members
WHERE kind IN ('bigint', 'double', 'array<bigint>')
