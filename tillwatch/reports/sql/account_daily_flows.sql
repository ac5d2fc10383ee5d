WITH legs AS (
    SELECT account_to AS account_id, transaction_date, amount AS received, 0 AS paid
    FROM $booked_payments
    UNION ALL
    SELECT account_from, transaction_date, 0, amount FROM $booked_payments
)
SELECT account_id, transaction_date, sum(received)::DOUBLE AS inflow, sum(paid)::DOUBLE AS outflow,
    sum(received - paid)::DOUBLE AS net_flow,
    (sum(sum(received - paid)) OVER (PARTITION BY account_id ORDER BY transaction_date))::DOUBLE
        AS running_net
FROM legs
GROUP BY account_id, transaction_date
