WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER ((transaction_id <> '' AND customer_id <> '' AND account_from <> ''
            AND account_to <> '') IS NOT TRUE) AS ids_present,
        count(*) FILTER (amount IS NULL OR isnan(amount)) AS amount_present,
        count(*) FILTER (rounded_amount <= 0) AS amount_positive,
        count(*) FILTER (nullif(account_from, '') = account_to) AS accounts_differ,
        count(*) FILTER ((lower(status) IN ('success', 'failed', 'pending')) IS NOT TRUE)
            AS status_valid,
        count(*) FILTER ((lower(channel) IN ('mobile', 'atm', 'web', 'branch')) IS NOT TRUE)
            AS channel_valid,
        count(*) FILTER ((lower(transaction_type)
            IN ('transfer', 'payment', 'withdrawal', 'deposit')) IS NOT TRUE) AS type_valid,
        count(*) FILTER (parsed_time IS NULL) AS time_readable,
        count(*) FILTER (parsed_time > landed_at) AS time_not_future,
        count(*) FILTER (transaction_id <> '' AND id_rows > 1) AS id_unique
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS id_rows FROM $judged_rows)
)
SELECT check_name, total_rows, failed_rows, failed_rows / nullif(total_rows, 0) AS failed_share,
    failed_rows * 100 <= total_rows AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)
