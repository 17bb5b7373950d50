SELECT 'league_entries' AS table_name, false AS first_run_skipped, count(*) AS first_run_rows,
       count(*) AS row_count
FROM silver_league_entries
UNION ALL SELECT 'summoners', true, 0, count(*) FROM silver_summoners
UNION ALL SELECT 'accounts', false, count(*), count(*) FROM silver_accounts
