WITH waiting AS (
    SELECT *, (SELECT max(landed_at) FROM raw_transactions) - txn_timestamp AS waited
    FROM $upsert_transactions
    WHERE status = 'pending'
)
SELECT channel,
    CASE
        WHEN waited IS NULL THEN 'unknown'
        WHEN waited < INTERVAL 24 HOUR THEN 'under_1d'
        WHEN waited < INTERVAL 72 HOUR THEN '1d_to_3d'
        WHEN waited < INTERVAL 168 HOUR THEN '3d_to_7d'
        ELSE '7d_or_more'
    END AS age_band,
    count(*) AS pending_count, sum(amount) AS pending_volume, min(txn_timestamp) AS oldest_txn_at
FROM waiting
GROUP BY ALL
