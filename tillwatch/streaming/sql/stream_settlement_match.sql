WITH opened AS (
    SELECT transaction_id, min(landed_at) AS pending_at
    FROM $clean_rows
    WHERE status = 'pending'
    GROUP BY ALL
)
SELECT opened.transaction_id, pending_at, coalesce(status, 'unmatched') AS outcome,
    landed_at AS settled_at
FROM opened
LEFT JOIN $clean_rows AS settlement
    ON settlement.transaction_id = opened.transaction_id AND status <> 'pending'
    AND landed_at BETWEEN pending_at AND pending_at + INTERVAL 86400 SECOND
QUALIFY row_number() OVER (PARTITION BY opened.transaction_id ORDER BY landed_at, status DESC) = 1
