SELECT * EXCLUDE (rounded_amount, parsed_time, failed_step),
    ['missing_field', 'amount_not_positive', 'same_account', 'invalid_status', 'invalid_channel']
        [failed_step] AS reject_reason
FROM $judged_rows
WHERE failed_step IS NOT NULL
