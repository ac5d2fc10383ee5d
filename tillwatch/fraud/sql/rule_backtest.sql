WITH fired AS (
    SELECT transaction_id, is_fraud, coalesce(rule_name, 'ANY') AS label, bool_or(holds) AS fires
    FROM $rule_outcomes JOIN $verdicts USING (transaction_id)
    GROUP BY transaction_id, is_fraud, ROLLUP (rule_name)
),
rules AS (
    SELECT unnest(['HIGH_VALUE_TRANSACTION', 'OFF_HOURS_TRANSACTION', 'ROUND_AMOUNT',
        'HIGH_VELOCITY', 'MULTIPLE_FAILURES', 'ANY']) AS rule_name
)
SELECT rule_name,
    count(*) FILTER (fires AND is_fraud) AS true_positives,
    count(*) FILTER (fires AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT fires AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT fires AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM rules LEFT JOIN fired ON label = rule_name
GROUP BY rule_name
