-- Every clean row with its window counts, the result of each rule, and its flag.
WITH counted AS (
    SELECT *,
        count(*) OVER (account RANGE INTERVAL 60 SECOND PRECEDING) AS recent_count,
        count(*) FILTER (status = 'failed') OVER (account RANGE INTERVAL 300 SECOND PRECEDING)
            AS recent_failures
    FROM $clean_rows
    WINDOW account AS (PARTITION BY account_from ORDER BY txn_timestamp NULLS FIRST)
)
SELECT *,
    amount > 1000000 AS high_value,
    coalesce(transaction_hour BETWEEN 1 AND 4, false) AS off_hours,
    amount > 100000 AND isfinite(amount) AND amount % 1000 = 0 AS round_amount,
    recent_count > 5 AS high_velocity,
    recent_failures > 3 AS multiple_failures,
    CASE
        WHEN round_amount THEN 'ROUND_AMOUNT'
        WHEN off_hours THEN 'OFF_HOURS_TRANSACTION'
        WHEN high_value THEN 'HIGH_VALUE_TRANSACTION'
    END AS row_reason,
    CASE
        WHEN multiple_failures THEN 'MULTIPLE_FAILURES'
        WHEN high_velocity THEN 'HIGH_VELOCITY'
        ELSE row_reason
    END AS flag_reason,
    flag_reason IS NOT NULL AS is_flagged
FROM counted
