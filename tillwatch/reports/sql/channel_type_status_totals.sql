SELECT grouping(channel, transaction_type, status)::INT AS total_level, channel, transaction_type,
    status, count(*) AS txn_count, sum(amount) AS total_volume,
    count(*) FILTER (is_flagged) AS flagged_count, count(DISTINCT customer_id) AS customer_count
FROM $ruled_rows
GROUP BY CUBE (channel, transaction_type, status)
HAVING count(*) > 0
