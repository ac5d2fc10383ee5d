SELECT transaction_id, account_from, transaction_date, amount,
    count(*) OVER baseline AS baseline_count,
    avg(amount) OVER baseline AS baseline_mean,
    stddev_samp(amount) OVER baseline AS baseline_stddev,
    (amount - baseline_mean) / baseline_stddev AS z_score
FROM $timed_payments
WHERE isfinite(amount)
WINDOW baseline AS (
    PARTITION BY account_from ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_count >= 10 AND min(amount) OVER baseline < max(amount) OVER baseline
    AND z_score > 4
