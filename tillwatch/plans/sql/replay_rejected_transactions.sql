-- Only a row that failed on its status or channel can be repaired.
WITH repaired AS (
    SELECT transaction_id, parsed_time AS txn_timestamp, customer_id, account_from, account_to,
        rounded_amount AS amount, lower(nullif(transaction_type, '')) AS transaction_type,
        if(lower(trim(channel, ' ')) = 'ussd', 'mobile', lower(trim(channel, ' '))) AS channel,
        if(lower(trim(status, ' ')) = 'timeout', 'failed', lower(trim(status, ' '))) AS status,
        nullif(city, '') AS city, parsed_time::DATE AS transaction_date,
        hour(parsed_time)::INT AS transaction_hour, failed_step IS NOT NULL AS is_replayed
    FROM $judged_rows
    WHERE coalesce(failed_step >= 4, true)
),
reflagged AS (
    SELECT *,
        CASE
            WHEN count(*) FILTER (status = 'failed')
                OVER (account RANGE INTERVAL 300 SECOND PRECEDING) > 3 THEN 'MULTIPLE_FAILURES'
            WHEN count(*) OVER (account RANGE INTERVAL 60 SECOND PRECEDING) > 5 THEN 'HIGH_VELOCITY'
            WHEN amount > 100000 AND isfinite(amount) AND amount % 1000 = 0 THEN 'ROUND_AMOUNT'
            WHEN transaction_hour BETWEEN 1 AND 4 THEN 'OFF_HOURS_TRANSACTION'
            WHEN amount > 1000000 THEN 'HIGH_VALUE_TRANSACTION'
        END AS flag_reason
    FROM repaired
    WHERE status IN ('success', 'failed', 'pending')
        AND channel IN ('mobile', 'atm', 'web', 'branch')
    WINDOW account AS (PARTITION BY account_from ORDER BY txn_timestamp NULLS FIRST)
)
SELECT *, flag_reason IS NOT NULL AS is_flagged FROM reflagged
