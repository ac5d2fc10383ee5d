SELECT txn.transaction_id, txn.customer_id, txn.txn_timestamp, txn.amount,
    period.customer_id IS NOT NULL AS customer_known, period.account_tier,
    period.city AS home_city, period.is_active
FROM $clean_rows AS txn
LEFT JOIN $customer_history AS period
    ON period.customer_id = txn.customer_id
    AND txn.txn_timestamp >= coalesce(period.valid_from, '-infinity')
    AND txn.txn_timestamp < coalesce(period.valid_to, 'infinity')
