WITH alerts AS (
    SELECT *,
        txn_timestamp > lag(txn_timestamp) OVER (PARTITION BY account_from ORDER BY txn_timestamp)
            + INTERVAL 1800 SECOND AS opens_case
    FROM $ruled_rows
    WHERE is_flagged AND txn_timestamp IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens_case) OVER (PARTITION BY account_from ORDER BY txn_timestamp)
            AS case_no
    FROM alerts
)
SELECT account_from, min(txn_timestamp) AS case_start, max(txn_timestamp) AS case_end,
    count(*) AS flagged_count, sum(amount) AS flagged_volume,
    arg_max(flag_reason, list_position(['HIGH_VALUE_TRANSACTION', 'OFF_HOURS_TRANSACTION',
        'ROUND_AMOUNT', 'HIGH_VELOCITY', 'MULTIPLE_FAILURES'], flag_reason)) AS top_reason
FROM numbered
GROUP BY account_from, case_no
