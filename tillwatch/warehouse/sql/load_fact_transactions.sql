SELECT transaction_id, replace(transaction_date::VARCHAR, '-', '') AS date_id, customer_id,
    account_from, account_to, amount, transaction_type, channel, status, is_flagged, flag_reason,
    transaction_hour, transaction_date::VARCHAR AS transaction_date
FROM $ruled_rows
