WITH legs AS (
    SELECT transaction_date, account_from, account_to, count(*) AS payments, sum(amount) AS total
    FROM $timed_payments
    GROUP BY ALL
)
SELECT a.transaction_date, a.account_from AS account_a, b.account_from AS account_b,
    c.account_from AS account_c, a.payments + b.payments + c.payments AS payment_count,
    least(a.total, b.total, c.total) AS circled_amount
FROM legs AS a
JOIN legs AS b ON b.transaction_date = a.transaction_date AND b.account_from = a.account_to
JOIN legs AS c ON c.transaction_date = a.transaction_date AND c.account_from = b.account_to
    AND c.account_to = a.account_from
WHERE a.account_from < b.account_from AND a.account_from < c.account_from
