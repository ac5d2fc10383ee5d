SELECT transaction_id, count(*) AS row_count,
    count(DISTINCT (details, status)) AS version_count,
    CASE
        WHEN version_count = 1 THEN 'redelivery'
        WHEN count(DISTINCT details) = 1 THEN 'status_change'
        ELSE 'conflict'
    END AS repeat_kind,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (
    SELECT *, (txn_timestamp, customer_id, account_from, account_to, amount, transaction_type,
        channel, city) AS details
    FROM $clean_rows
)
GROUP BY transaction_id
HAVING count(*) > 1
