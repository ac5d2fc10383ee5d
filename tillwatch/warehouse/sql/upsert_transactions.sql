SELECT *
FROM $clean_rows
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY status <> 'pending' DESC, landed_at DESC, txn_timestamp DESC NULLS LAST,
        customer_id DESC, account_from DESC, account_to DESC, amount DESC,
        transaction_type DESC NULLS LAST, channel DESC, status DESC, city DESC NULLS LAST
) = 1
