SELECT transaction_id, parsed_time AS txn_timestamp, customer_id, account_from, account_to,
    rounded_amount AS amount, lower(nullif(transaction_type, '')) AS transaction_type,
    lower(channel) AS channel, lower(status) AS status, nullif(city, '') AS city,
    parsed_time::DATE AS transaction_date, hour(parsed_time)::INT AS transaction_hour, landed_at
FROM $judged_rows
WHERE failed_step IS NULL
