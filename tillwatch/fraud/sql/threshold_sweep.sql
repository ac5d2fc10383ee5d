WITH trials AS (
    SELECT rule_name, unnest(limits)::BIGINT AS rule_limit
    FROM (VALUES
        ('HIGH_VALUE_TRANSACTION', [250000, 500000, 1000000, 2000000]),
        ('ROUND_AMOUNT', [10000, 50000, 100000, 500000]),
        ('HIGH_VELOCITY', [3, 5, 8, 12]),
        ('MULTIPLE_FAILURES', [1, 2, 3, 5])) AS adjustable(rule_name, limits)
),
measured AS (
    SELECT account_from,
        high_value::INT + off_hours::INT + round_amount::INT + high_velocity::INT
            + multiple_failures::INT AS rules_met,
        unnest(['HIGH_VALUE_TRANSACTION', 'ROUND_AMOUNT', 'HIGH_VELOCITY', 'MULTIPLE_FAILURES'])
            AS rule_name,
        unnest([amount, if(isfinite(amount) AND amount % 1000 = 0, amount, 0), recent_count,
            recent_failures]) AS measure,
        unnest([high_value, round_amount, high_velocity, multiple_failures]) AS usually_holds
    FROM $ruled_rows
)
SELECT trials.*, count(account_from) AS hit_count, count(DISTINCT account_from) AS account_count,
    count(*) FILTER (rules_met = usually_holds::INT) AS sole_hit_count
FROM trials LEFT JOIN measured ON measured.rule_name = trials.rule_name AND measure > rule_limit
GROUP BY ALL
