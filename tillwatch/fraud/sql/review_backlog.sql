WITH alerts AS (
    SELECT transaction_date, flag_reason, transaction_id, min(landed_at) AS landed_at
    FROM $ruled_rows
    WHERE is_flagged
    GROUP BY ALL
), seen AS (
    SELECT transaction_id, min(reviewed_at) AS reviewed_at FROM fraud_reviews GROUP BY ALL
)
SELECT transaction_date, flag_reason,
    count(*) AS flagged_count,
    count(*) - count(reviewed_at) AS waiting_count,
    count(reviewed_at) - count(is_fraud) AS undecided_count,
    count(*) FILTER (is_fraud) AS confirmed_count,
    count(*) FILTER (NOT is_fraud) AS cleared_count,
    avg(floor(epoch(reviewed_at)) - floor(epoch(landed_at))) AS mean_wait_seconds
FROM alerts
LEFT JOIN seen USING (transaction_id)
LEFT JOIN $verdicts USING (transaction_id)
GROUP BY ALL
