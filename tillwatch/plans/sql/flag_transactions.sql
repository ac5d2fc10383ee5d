SELECT transaction_id, txn_timestamp, customer_id, account_from, account_to, amount,
    transaction_type, channel, status, city, transaction_date, transaction_hour, is_flagged,
    flag_reason
FROM $ruled_rows
