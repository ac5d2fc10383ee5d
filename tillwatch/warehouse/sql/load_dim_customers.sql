SELECT customer_id, full_name, age, city, account_tier, join_date, is_active
FROM customer_master
WHERE customer_id NOT IN (SELECT customer_id FROM customer_updates)
UNION ALL
SELECT customer_id, full_name, age, city, account_tier, join_date, is_active
FROM customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_deleted
