WITH firsts AS (
    SELECT *
    FROM $timed_payments
    QUALIFY row_number()
        OVER (PARTITION BY account_from, account_to ORDER BY txn_timestamp, transaction_id) = 1
)
SELECT transaction_id, account_from, account_to, txn_timestamp, amount,
    rank() OVER payer - 1 AS known_payees
FROM firsts
WINDOW payer AS (PARTITION BY account_from ORDER BY txn_timestamp)
QUALIFY amount > 100000 AND min(txn_timestamp) OVER payer + INTERVAL 7 DAY <= txn_timestamp
