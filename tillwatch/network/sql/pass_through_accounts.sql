WITH received AS (
    SELECT account_to AS account_id, transaction_date, min(txn_timestamp) AS first_in_at,
        sum(amount) AS total, count(DISTINCT account_from) AS payer_count
    FROM $booked_payments
    GROUP BY ALL
)
SELECT account_id, received.transaction_date, first_in_at, total::DOUBLE AS inflow,
    sum(amount)::DOUBLE AS outflow, payer_count, count(DISTINCT account_to) AS payee_count
FROM received
JOIN $booked_payments AS paid
    ON account_from = account_id AND paid.transaction_date = received.transaction_date
WHERE total > 100000 AND txn_timestamp >= first_in_at
GROUP BY account_id, received.transaction_date, first_in_at, total, payer_count
HAVING sum(amount) * 10 BETWEEN total * 9 AND total * 11
