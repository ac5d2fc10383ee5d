WITH RECURSIVE shares AS (
    SELECT account_from, account_to,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY account_from) AS portion
    FROM $upsert_transactions
    WHERE status = 'success' AND isfinite(amount)
    GROUP BY account_from, account_to
),
accounts AS (
    SELECT account_id, account_id IN (SELECT account_from FROM shares) AS pays,
        count(*) OVER () AS n
    FROM (SELECT account_from AS account_id FROM shares UNION SELECT account_to FROM shares)
),
ranks(iteration, account_id, pays, n, flow_rank) AS (
    SELECT 0, account_id, pays, n, 1 / n FROM accounts
    UNION ALL
    SELECT iteration + 1, account_id, pays, n,
        0.15 / n + 0.85 * (coalesce(given, 0) + sum(if(pays, 0, flow_rank)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT account_to, sum(flow_rank * portion) AS given
        FROM ranks JOIN shares ON account_from = account_id
        GROUP BY account_to
    ) ON account_to = account_id
    WHERE iteration < 15
)
SELECT account_id, flow_rank FROM ranks WHERE iteration = 15
