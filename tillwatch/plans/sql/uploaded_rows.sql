SELECT fields[1] AS transaction_id, fields[2] AS txn_timestamp, fields[3] AS customer_id,
    fields[4] AS account_from, fields[5] AS account_to, amount, fields[7] AS transaction_type,
    fields[8] AS channel, fields[9] AS status, fields[10] AS city, file_path
FROM $upload_lines
WHERE line_no > 1
