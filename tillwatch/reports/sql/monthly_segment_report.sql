SELECT calendar.year, calendar.month, lower(customer.account_tier) AS account_tier,
    lower(account.account_type) AS account_type, upper(account.currency) AS currency,
    count(*) AS txn_count, count(DISTINCT fact.customer_id) AS customer_count,
    sum(amount) AS total_volume, count(*) FILTER (is_flagged) AS flagged_count,
    count(*) FILTER (is_holiday) AS holiday_txn_count
FROM $load_fact_transactions AS fact
JOIN $load_dim_date AS calendar USING (date_id)
LEFT JOIN $load_dim_customers AS customer ON customer.customer_id = fact.customer_id
LEFT JOIN $load_dim_accounts AS account ON account.account_id = fact.account_from
GROUP BY ALL
