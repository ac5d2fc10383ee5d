SELECT transaction_id, account_from, txn_timestamp, amount,
    lag(txn_timestamp) OVER (PARTITION BY account_from ORDER BY txn_timestamp, transaction_id)
        AS previous_payment_at
FROM $timed_payments
QUALIFY amount > 100000 AND txn_timestamp >= previous_payment_at + INTERVAL 7 DAY
