SELECT transaction_id, account_from, account_to, txn_timestamp, amount::DOUBLE AS amount,
    count(*) OVER recent AS piece_count, (sum(amount) OVER recent)::DOUBLE AS window_total
FROM $booked_payments
WHERE amount <= 1000000
WINDOW recent AS (
    PARTITION BY account_from, account_to ORDER BY txn_timestamp
    RANGE INTERVAL 86400 SECOND PRECEDING
)
QUALIFY piece_count >= 3 AND window_total > 1000000
