WITH deleted AS (
    SELECT customer_id FROM customer_updates
    WHERE customer_id NOT IN (SELECT customer_id FROM $load_dim_customers)
),
marked AS (SELECT *, customer_id IN (FROM deleted) AS is_erased FROM $clean_rows)
SELECT layer, transaction_date, count(*) AS txn_count,
    count(*) FILTER (is_erased) AS erased_count,
    count(city) FILTER (NOT is_erased AND layer <> 'fact') AS rows_with_city,
    count(DISTINCT customer_id) FILTER (NOT is_erased) AS customer_count,
    sum(amount) AS total_volume
FROM (SELECT *, unnest(['clean', 'flagged', 'fact']) AS layer FROM marked)
GROUP BY layer, transaction_date
