SELECT transaction_date, channel, count(*) AS txn_count, sum(amount) AS total_volume,
    max(amount) AS max_transaction, count(*) FILTER (status = 'success') AS successful_count,
    count(*) FILTER (status = 'failed') AS failed_count
FROM $clean_rows
WHERE transaction_date IS NOT NULL
GROUP BY ALL
