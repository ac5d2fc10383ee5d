-- Three selections of the uploads' clean rows, each flagged among itself.
WITH selections AS (
    SELECT 'all' AS selection, * FROM $clean_uploaded_rows
    UNION ALL
    SELECT 'sound', * FROM $clean_uploaded_rows
    WHERE file_path IN (
        SELECT file_path FROM $audit_landed_files WHERE header_ok AND copy_of IS NULL)
    UNION ALL
    SELECT 'in hour folders', * FROM $clean_uploaded_rows
    WHERE regexp_matches(file_path, '^\d{4}/\d\d/\d\d/\d\d/') AND file_path >= '0001'
        AND try_strptime(file_path[:13], '%Y/%m/%d/%H') IS NOT NULL
)
SELECT *,
    CASE
        WHEN count(*) FILTER (status = 'failed')
            OVER (account RANGE INTERVAL 300 SECOND PRECEDING) > 3 THEN 'MULTIPLE_FAILURES'
        WHEN count(*) OVER (account RANGE INTERVAL 60 SECOND PRECEDING) > 5 THEN 'HIGH_VELOCITY'
        WHEN amount > 100000 AND isfinite(amount) AND amount % 1000 = 0 THEN 'ROUND_AMOUNT'
        WHEN transaction_hour BETWEEN 1 AND 4 THEN 'OFF_HOURS_TRANSACTION'
        WHEN amount > 1000000 THEN 'HIGH_VALUE_TRANSACTION'
    END AS flag_reason
FROM selections
WINDOW account AS (PARTITION BY selection, account_from ORDER BY txn_timestamp NULLS FIRST)
