SELECT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount)
FROM $timed_payments
WHERE amount < 1e15
