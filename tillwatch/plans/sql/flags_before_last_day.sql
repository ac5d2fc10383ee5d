-- The clean rows landed before the latest landing date, flagged among themselves.
SELECT customer_id, txn_timestamp, transaction_date,
    row_reason IS NOT NULL
        OR count(*) OVER (account RANGE INTERVAL 60 SECOND PRECEDING) > 5
        OR count(*) FILTER (status = 'failed')
            OVER (account RANGE INTERVAL 300 SECOND PRECEDING) > 3 AS is_flagged
FROM $ruled_rows
WHERE landed_at < (SELECT max(landed_at)::DATE FROM raw_transactions)
WINDOW account AS (PARTITION BY account_from ORDER BY txn_timestamp NULLS FIRST)
