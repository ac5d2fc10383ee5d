WITH delivered AS (
    SELECT landed_at::DATE AS landing_date, count(*) AS raw_rows,
        count(failed_step) AS rejected_rows, count(*) FILTER (failed_step IS NULL) AS clean_rows,
        coalesce(sum(rounded_amount) FILTER (failed_step IS NULL), 0) AS clean_volume
    FROM $judged_rows
    GROUP BY ALL
),
standing AS (
    SELECT landed_at::DATE AS landing_date, count(*) AS kept, sum(amount) AS volume
    FROM $upsert_transactions
    GROUP BY ALL
)
SELECT delivered.*, delivered.clean_rows - coalesce(kept, 0) AS superseded_rows,
    coalesce(kept, 0) AS current_rows, coalesce(volume, 0) AS current_volume
FROM delivered LEFT JOIN standing USING (landing_date)
