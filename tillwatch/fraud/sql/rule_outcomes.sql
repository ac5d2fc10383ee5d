-- One row per clean row and rule, with whether the rule holds.
UNPIVOT $ruled_rows
ON high_value AS 'HIGH_VALUE_TRANSACTION', off_hours AS 'OFF_HOURS_TRANSACTION',
    round_amount AS 'ROUND_AMOUNT', high_velocity AS 'HIGH_VELOCITY',
    multiple_failures AS 'MULTIPLE_FAILURES'
INTO NAME rule_name VALUE holds
