WITH items AS (
    SELECT *, date_trunc('week', transaction_date)::DATE AS week_start,
        unnest(['total', 'reason', 'channel', 'city']) AS section,
        unnest([NULL, flag_reason, channel, nullif(lower(trim(city, ' ')), '')]) AS item
    FROM $backfill_dates
),
weeks AS (
    SELECT week_start, section, item, count(*) AS txn_count,
        count(*) FILTER (is_flagged) AS flagged_count,
        coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_volume,
        count(DISTINCT account_from) FILTER (is_flagged) AS flagged_accounts
    FROM items
    GROUP BY week_start, section, item
)
SELECT weeks.*,
    CASE WHEN weeks.week_start IS NOT NULL THEN coalesce(before.flagged_count, 0) END
        AS previous_flagged
FROM weeks
LEFT JOIN weeks AS before ON before.week_start = weeks.week_start - 7
    AND before.section = weeks.section AND before.item IS NOT DISTINCT FROM weeks.item
