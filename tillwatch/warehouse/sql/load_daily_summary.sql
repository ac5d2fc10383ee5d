SELECT transaction_date AS summary_date,
    count(*)::INT AS total_transactions,
    sum(amount) AS total_volume,
    avg(amount) AS avg_transaction,
    max(amount) AS max_transaction,
    count(*) FILTER (status = 'success')::INT AS successful_count,
    count(*) FILTER (status = 'failed')::INT AS failed_count,
    count(*) FILTER (is_flagged)::INT AS flagged_count,
    coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_volume
FROM $ruled_rows
WHERE transaction_date IS NOT NULL
GROUP BY ALL
