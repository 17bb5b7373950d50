SELECT match_id, participant_id, value,
       'challenges_' || lower(name[1] || regexp_replace(name[2:], '([A-Z])', '_\1', 'g'))
           AS column_name,
       CASE WHEN regexp_matches(value, '^-?\d+$') THEN 'bigint'
            WHEN json_type(value) = 'DOUBLE' THEN 'double'
            WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
            WHEN regexp_matches(value, '^\[[-0-9,]*\]$') THEN 'array<bigint>'
            WHEN json_type(value) <> 'NULL' THEN 'string' END AS kind
FROM (
    SELECT match_id, participant_id, unnest(names) AS name,
           generate_subscripts(names, 1) AS member_no, unnest(element -> '$.challenges.*') AS value
    FROM (SELECT *, json_keys(element, '$.challenges') AS names FROM kept_participants)
)
QUALIFY row_number() OVER (
    PARTITION BY match_id, participant_id, column_name ORDER BY member_no DESC) = 1
