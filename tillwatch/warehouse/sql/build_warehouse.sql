SELECT 'dim_date' AS table_name, count(*) AS row_count, 9 AS column_count FROM $load_dim_date
UNION ALL SELECT 'dim_customers', count(*), 7 FROM $load_dim_customers
UNION ALL SELECT 'dim_accounts', count(*), 5 FROM $load_dim_accounts
UNION ALL SELECT 'fact_transactions', count(*), 14 FROM $clean_rows
UNION ALL SELECT 'agg_daily_summary', count(*), 9 FROM $load_daily_summary
UNION ALL SELECT 'stg_transactions', count(*), 15 FROM $clean_rows
