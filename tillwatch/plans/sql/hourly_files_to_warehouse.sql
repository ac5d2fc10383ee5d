SELECT transaction_id, replace(transaction_date::VARCHAR, '-', '') AS date_id, customer_id,
    account_from, account_to, amount, transaction_type, channel, status,
    flag_reason IS NOT NULL AS is_flagged, flag_reason, transaction_hour,
    transaction_date::VARCHAR AS transaction_date,
    CASE WHEN txn_timestamp IS NOT NULL
        THEN transaction_date IN (SELECT holiday_date FROM bank_holidays)
    END AS is_holiday,
    CASE WHEN txn_timestamp IS NOT NULL THEN count(*) OVER same_day END::INT AS day_transactions,
    CASE WHEN txn_timestamp IS NOT NULL THEN count(flag_reason) OVER same_day END::INT
        AS day_flagged
FROM $flagged_uploaded_rows
WHERE selection = 'in hour folders'
WINDOW same_day AS (PARTITION BY transaction_date)
