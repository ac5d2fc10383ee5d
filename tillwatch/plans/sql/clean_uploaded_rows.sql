-- The clean rows of all uploads, each with the path of its file.
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(txn_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND txn_timestamp >= '0001'
            THEN try_strptime(txn_timestamp, '%Y-%m-%d %H:%M:%S')
        END AS txn_timestamp,
        coalesce(round(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, amount)
            AS amount,
        lower(transaction_type) AS transaction_type,
        lower(channel) AS channel,
        lower(status) AS status)
    FROM $uploaded_rows
)
SELECT *, txn_timestamp::DATE AS transaction_date, hour(txn_timestamp)::INT AS transaction_hour
FROM typed
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND account_from <> account_to
    AND amount > 0 AND NOT isnan(amount)
    AND status IN ('success', 'failed', 'pending') AND channel IN ('mobile', 'atm', 'web', 'branch')
