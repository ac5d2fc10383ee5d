SELECT transaction_date::VARCHAR AS transaction_date, flag_reason,
    count(*) AS txn_count, sum(amount) AS total_volume
FROM $ruled_rows
GROUP BY ALL
