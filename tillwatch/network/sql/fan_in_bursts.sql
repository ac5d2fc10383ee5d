WITH counted AS (
    SELECT *,
        count(DISTINCT account_from) OVER (
            PARTITION BY account_to ORDER BY txn_timestamp RANGE INTERVAL 3600 SECOND PRECEDING
        ) AS payers
    FROM $timed_payments
)
SELECT account_to, transaction_date, max(payers) AS peak_payers,
    first(txn_timestamp ORDER BY payers DESC, txn_timestamp) AS peak_at, count(*) AS payment_count
FROM counted
GROUP BY ALL
HAVING max(payers) >= 5
