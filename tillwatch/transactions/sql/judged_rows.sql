-- Every delivered row, with its typed values and the first cleaning step that it fails.
WITH typed AS (
    SELECT *,
        -- Half up on the shortest decimal form; what no decimal holds needs no rounding.
        coalesce(round(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, amount)
            AS rounded_amount,
        CASE WHEN regexp_full_match(txn_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND txn_timestamp >= '0001'
            THEN try_strptime(txn_timestamp, '%Y-%m-%d %H:%M:%S')
        END AS parsed_time
    FROM raw_transactions
)
SELECT *,
    CASE
        WHEN (transaction_id <> '' AND customer_id <> '' AND account_from <> ''
            AND account_to <> '' AND NOT isnan(amount)) IS NOT TRUE THEN 1
        WHEN rounded_amount <= 0 THEN 2
        WHEN account_from = account_to THEN 3
        WHEN (lower(status) IN ('success', 'failed', 'pending')) IS NOT TRUE THEN 4
        WHEN (lower(channel) IN ('mobile', 'atm', 'web', 'branch')) IS NOT TRUE THEN 5
    END AS failed_step
FROM typed
