SELECT transaction_id, account_from, txn_timestamp, status, recent_count AS txn_count_1min,
    recent_failures AS fail_count_5min
FROM $ruled_rows
