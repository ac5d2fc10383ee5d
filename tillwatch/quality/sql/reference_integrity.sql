SELECT transaction_date, count(*) AS txn_count,
    count(*) FILTER (customer.customer_id IS NULL) AS unknown_customer,
    count(*) FILTER (NOT customer.is_active) AS inactive_customer,
    count(*) FILTER (payer.account_id IS NULL) AS unknown_payer,
    count(*) FILTER (payee.account_id IS NULL) AS unknown_payee,
    count(*) FILTER (payer.customer_id <> txn.customer_id) AS not_owner,
    count(*) FILTER (transaction_date < payer.opened_date) AS before_opening
FROM $clean_rows AS txn
LEFT JOIN $load_dim_customers AS customer ON customer.customer_id = txn.customer_id
LEFT JOIN account_master AS payer ON payer.account_id = txn.account_from
LEFT JOIN account_master AS payee ON payee.account_id = txn.account_to
GROUP BY ALL
