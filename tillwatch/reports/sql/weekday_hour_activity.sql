SELECT (cell // 24 + 1)::INT AS weekday_no, (cell % 24)::INT AS transaction_hour,
    count(amount) AS txn_count, count(*) FILTER (status = 'failed') AS failed_count,
    count(*) FILTER (is_flagged) AS flagged_count,
    quantile_disc(amount, 0.5) / 2 - quantile_disc(-amount, 0.5) / 2 AS median_amount
FROM range(168) AS week(cell)
LEFT JOIN $ruled_rows AS txn ON cell = (isodow(transaction_date) - 1) * 24 + txn.transaction_hour
GROUP BY cell
