WITH earlier AS (
    SELECT transaction_date, count(*) AS total, count(*) FILTER (is_flagged) AS flagged
    FROM $flags_before_last_day
    GROUP BY ALL
)
SELECT summary.*,
    (total_transactions - coalesce(total, 0))::INT AS added_transactions,
    (flagged_count - coalesce(flagged, 0))::INT AS added_flagged
FROM $load_daily_summary AS summary LEFT JOIN earlier ON transaction_date = summary_date
