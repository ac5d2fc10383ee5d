SELECT
    translate(nullif(COLUMNS(* EXCLUDE (amount, landed_at)), ''), chr(13) || chr(10), '  '),
    amount,
    date_trunc('hour', landed_at) AS landing_hour
FROM raw_transactions
