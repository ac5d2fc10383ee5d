WITH at_first AS (
    SELECT txn.*,
        (SELECT CASE
                WHEN count(*) FILTER (other.status = 'failed') > 3 THEN 'MULTIPLE_FAILURES'
                WHEN count(*) FILTER (other.txn_timestamp IS NULL
                    OR other.txn_timestamp >= txn.txn_timestamp - INTERVAL 60 SECOND) > 5
                    THEN 'HIGH_VELOCITY'
            END
        FROM $clean_rows AS other
        WHERE other.account_from = txn.account_from
            AND date_trunc('hour', other.landed_at) <= date_trunc('hour', txn.landed_at)
            AND coalesce(other.txn_timestamp, 'infinity')
                BETWEEN coalesce(txn.txn_timestamp - INTERVAL 300 SECOND, 'infinity')
                AND coalesce(txn.txn_timestamp, 'infinity')) AS window_reason
    FROM $ruled_rows AS txn
    WHERE high_velocity OR multiple_failures
)
SELECT transaction_id, account_from, txn_timestamp, date_trunc('hour', landed_at) AS landing_hour,
    coalesce(window_reason, row_reason) AS first_reason, flag_reason AS final_reason
FROM at_first
WHERE first_reason IS DISTINCT FROM final_reason
