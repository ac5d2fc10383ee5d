WITH records AS (
    SELECT customer_id, NULL::TIMESTAMP AS changed_at, full_name, city FROM customer_master
    UNION ALL
    SELECT customer_id, changed_at, full_name, city
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
        AND NOT is_deleted
), plain AS (
    SELECT customer_id, changed_at AS edited_at,
        coalesce(lower(trim(full_name, ' ')), '') AS full_name,
        coalesce(lower(trim(city, ' ')), '') AS city
    FROM records
), edits AS (
    SELECT customer_id, edited_at,
        full_name <> lag(full_name) OVER customer AS name_changed,
        city <> lag(city) OVER customer AS city_changed
    FROM plain
    WINDOW customer AS (PARTITION BY customer_id ORDER BY edited_at NULLS FIRST)
    QUALIFY name_changed OR city_changed
)
SELECT transaction_id, customer_id, txn_timestamp, amount, edited_at, name_changed, city_changed
FROM $timed_payments JOIN edits USING (customer_id)
WHERE amount > 100000 AND txn_timestamp BETWEEN edited_at AND edited_at + INTERVAL 3 DAY
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY edited_at DESC) = 1
