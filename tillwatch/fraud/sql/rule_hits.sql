SELECT transaction_id, account_from, txn_timestamp, amount, status, rule_name,
    rule_name = flag_reason AS is_reported
FROM $rule_outcomes
WHERE holds
