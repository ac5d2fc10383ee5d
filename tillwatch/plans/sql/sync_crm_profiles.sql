WITH sent AS (
    SELECT customer_id, count(*) AS txn_count, count(*) FILTER (is_flagged) AS flagged_count,
        max(txn_timestamp) AS last_txn_at
    FROM $flags_before_last_day
    GROUP BY ALL
),
profiles AS (
    SELECT customer_id, count(*) AS txn_count, count(*) FILTER (is_flagged) AS flagged_count,
        coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_volume,
        max(txn_timestamp) AS last_txn_at
    FROM $ruled_rows
    GROUP BY ALL
)
SELECT profiles.*, if(sent.customer_id IS NULL, 'insert', 'update') AS sync_action
FROM profiles LEFT JOIN sent ON sent.customer_id = profiles.customer_id
WHERE profiles.txn_count IS DISTINCT FROM sent.txn_count
    OR profiles.flagged_count IS DISTINCT FROM sent.flagged_count
    OR profiles.last_txn_at IS DISTINCT FROM sent.last_txn_at
