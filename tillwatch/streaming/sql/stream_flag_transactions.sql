WITH on_time AS (
    SELECT transaction_id, txn_timestamp, customer_id, account_from, account_to, amount,
        transaction_type, channel, status, city, transaction_date, transaction_hour,
        CASE
            WHEN count(*) FILTER (status = 'failed')
                OVER (account RANGE INTERVAL 300 SECOND PRECEDING) > 3 THEN 'MULTIPLE_FAILURES'
            WHEN count(*) OVER (account RANGE INTERVAL 60 SECOND PRECEDING) > 5 THEN 'HIGH_VELOCITY'
            ELSE row_reason
        END AS flag_reason
    FROM $ruled_rows
    WHERE landed_at <= txn_timestamp + INTERVAL 7200 SECOND
    WINDOW account AS (PARTITION BY account_from ORDER BY txn_timestamp)
)
SELECT *, flag_reason IS NOT NULL AS is_flagged FROM on_time
