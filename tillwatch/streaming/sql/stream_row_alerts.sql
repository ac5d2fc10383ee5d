SELECT transaction_id, txn_timestamp, txn.customer_id, account_from, amount, status,
    row_reason AS flag_reason, account_type, account_tier
FROM $ruled_rows AS txn
LEFT JOIN account_master ON account_id = account_from
LEFT JOIN customer_master ON customer_master.customer_id = txn.customer_id
WHERE row_reason IS NOT NULL
