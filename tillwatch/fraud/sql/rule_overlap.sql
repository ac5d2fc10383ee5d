SELECT high_value, off_hours, round_amount, high_velocity, multiple_failures, count(*) AS txn_count,
    count(DISTINCT account_from) AS account_count, sum(amount) AS total_volume
FROM $ruled_rows
GROUP BY ALL
