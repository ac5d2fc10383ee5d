SELECT DISTINCT * EXCLUDE (transaction_date, transaction_hour, landed_at) FROM $clean_rows
