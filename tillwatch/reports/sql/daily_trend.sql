WITH daily AS (
    SELECT channel, transaction_date, sum(amount) AS total_volume, count(*) AS txn_count,
        count(*) FILTER (is_flagged) AS flagged_count
    FROM $ruled_rows
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT channel, transaction_date, total_volume,
    if(lag(transaction_date) OVER in_order = transaction_date - 1,
        lag(total_volume) OVER in_order, 0) AS previous_day_volume,
    sum(total_volume) OVER past_week / 7 AS avg_volume_7d,
    sum(total_volume) OVER (
        PARTITION BY channel, year(transaction_date), month(transaction_date)
        ORDER BY transaction_date
    ) AS month_to_date_volume,
    sum(flagged_count) OVER past_week / sum(txn_count) OVER past_week AS flag_share_7d
FROM daily
WINDOW in_order AS (PARTITION BY channel ORDER BY transaction_date),
    past_week AS (PARTITION BY channel ORDER BY transaction_date RANGE INTERVAL 6 DAY PRECEDING)
