SELECT transaction_id, amount, channel, status, flag_reason
FROM $ruled_rows
WHERE is_flagged
ORDER BY ALL
LIMIT 5
