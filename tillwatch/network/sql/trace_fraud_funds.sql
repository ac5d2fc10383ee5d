WITH RECURSIVE trails(account_id, arrived_at, is_direct) AS (
    SELECT account_to, txn_timestamp, true
    FROM $timed_payments JOIN $verdicts USING (transaction_id)
    WHERE is_fraud
    UNION
    SELECT account_to, txn_timestamp, false
    FROM trails JOIN $timed_payments ON account_from = account_id AND txn_timestamp > arrived_at
    WHERE amount > 100000
)
SELECT account_id, min(arrived_at) AS reached_at, bool_or(is_direct) AS is_direct
FROM trails
GROUP BY ALL
