SELECT *, coalesce(regexp_extract(game_version, '^[^.]*(\.[^.]*)?'), 'UNKNOWN') AS patch
FROM silver_matches
