SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, account_from,
    account_to, amount, txn_timestamp,
    date_diff('second', lag(txn_timestamp) OVER alike, txn_timestamp) AS gap_seconds
FROM $timed_payments
WINDOW alike AS (
    PARTITION BY account_from, account_to, amount ORDER BY txn_timestamp, transaction_id
)
QUALIFY gap_seconds <= 60
