WITH states AS (
    SELECT customer_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, city, account_tier,
        is_active
    FROM customer_master
    UNION ALL
    SELECT customer_id, changed_at, is_deleted, city, account_tier, is_active
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    SELECT *
    FROM states
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER in_order
        OR city IS DISTINCT FROM lag(city) OVER in_order
        OR account_tier IS DISTINCT FROM lag(account_tier) OVER in_order
        OR is_active IS DISTINCT FROM lag(is_active) OVER in_order
),
periods AS (
    SELECT *,
        lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)::INT AS version_no,
    city, account_tier, is_active, changed_at AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM periods
WHERE NOT is_deleted
