SELECT transaction_id, customer_id, txn_timestamp, city,
    lag(transaction_id) OVER in_order AS previous_transaction_id,
    lag(city) OVER in_order AS previous_city,
    date_diff('second', lag(txn_timestamp) OVER in_order, txn_timestamp) AS gap_seconds
FROM (SELECT * REPLACE (lower(trim(city, ' ')) AS city) FROM $upsert_transactions)
WHERE txn_timestamp IS NOT NULL AND city <> ''
WINDOW in_order AS (PARTITION BY customer_id ORDER BY txn_timestamp, transaction_id)
QUALIFY city <> previous_city AND gap_seconds <= 3600
