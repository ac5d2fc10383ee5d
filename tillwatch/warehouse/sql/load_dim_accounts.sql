SELECT account_id, customer_id, account_type, currency, opened_date FROM account_master
UNION ALL
SELECT account_from, min(customer_id), NULL, NULL, min(transaction_date)
FROM $clean_rows
WHERE account_from NOT IN (SELECT account_id FROM account_master)
GROUP BY account_from
