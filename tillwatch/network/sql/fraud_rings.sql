WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([account_from, account_to]) AS account_id,
        unnest([account_to, account_from]) AS partner
    FROM $ruled_rows
    WHERE status = 'success' AND (high_value OR round_amount)
),
-- A ring's smallest account is smaller than all of its partners, so only those start a search.
reached(account_id, origin) AS (
    SELECT account_id, account_id FROM links GROUP BY account_id HAVING account_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (account_id) WHERE partner > origin
),
members AS (SELECT account_id, min(origin) AS ring_id FROM reached GROUP BY ALL)
SELECT account_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size,
    count(*) AS link_count
FROM members JOIN links USING (account_id)
GROUP BY account_id, ring_id
