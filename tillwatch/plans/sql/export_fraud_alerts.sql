SELECT DISTINCT transaction_id, txn_timestamp, customer_id, account_from, amount, channel, status,
    flag_reason
FROM $ruled_rows
WHERE is_flagged
