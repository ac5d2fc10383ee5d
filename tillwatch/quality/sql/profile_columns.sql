WITH names AS (
    SELECT unnest(['transaction_id', 'txn_timestamp', 'customer_id', 'account_from', 'account_to',
        'transaction_type', 'channel', 'status', 'city']) AS column_name
),
tallies AS (
    SELECT column_name, text, count(*) AS copies
    FROM raw_transactions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (amount, landed_at))))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(copies) FILTER (text IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(copies) FILTER (text = ''), 0)::BIGINT AS empty_count,
    count(text) AS distinct_count,
    min(length(text))::INT AS min_length,
    max(length(text))::INT AS max_length,
    first(text ORDER BY copies DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (text IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN tallies USING (column_name)
GROUP BY ALL
