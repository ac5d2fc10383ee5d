SELECT transaction_date, account_from, count(*) AS txn_count,
    count(*) FILTER (is_flagged) AS flagged_count,
    sum(amount) FILTER (is_flagged) AS flagged_volume,
    row_number() OVER (PARTITION BY transaction_date ORDER BY flagged_count DESC, account_from)::INT
        AS daily_rank
FROM $ruled_rows
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, account_from
HAVING flagged_count > 0
QUALIFY daily_rank <= 10
