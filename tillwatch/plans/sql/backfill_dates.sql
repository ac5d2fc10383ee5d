WITH reflagged AS (
    SELECT * REPLACE (
        CASE
            WHEN (transaction_date BETWEEN '2024-12-30' AND '2025-01-01') IS NOT TRUE
                THEN flag_reason
            WHEN recent_failures > 2 THEN 'MULTIPLE_FAILURES'
            WHEN recent_count > 3 THEN 'HIGH_VELOCITY'
            WHEN round_amount OR off_hours THEN row_reason
            WHEN amount > 500000 THEN 'HIGH_VALUE_TRANSACTION'
        END AS flag_reason)
    FROM $ruled_rows
)
SELECT transaction_id, txn_timestamp, customer_id, account_from, account_to, amount,
    transaction_type, channel, status, city, transaction_date, transaction_hour,
    flag_reason IS NOT NULL AS is_flagged, flag_reason
FROM reflagged
