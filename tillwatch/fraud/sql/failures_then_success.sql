WITH attempts AS (
    SELECT *, row_number() OVER in_order AS attempt_no,
        lag(status) OVER in_order AS previous_status,
        lag(txn_timestamp) OVER in_order AS previous_at
    FROM $upsert_transactions
    WHERE txn_timestamp IS NOT NULL AND status <> 'pending'
    WINDOW in_order AS (PARTITION BY account_from ORDER BY txn_timestamp, transaction_id)
),
run_starts AS (
    SELECT * FROM attempts WHERE status = 'failed' AND previous_status IS DISTINCT FROM 'failed'
)
SELECT paid.transaction_id, paid.account_from, paid.txn_timestamp, paid.amount,
    paid.attempt_no - run.attempt_no AS failure_count, run.txn_timestamp AS first_failure_at
FROM attempts AS paid
ASOF JOIN run_starts AS run
    ON paid.account_from = run.account_from AND paid.attempt_no > run.attempt_no
WHERE paid.status = 'success' AND paid.previous_status = 'failed' AND failure_count >= 3
    AND paid.txn_timestamp <= paid.previous_at + INTERVAL 300 SECOND
