WITH windowed AS (
    SELECT channel, status,
        time_bucket(INTERVAL 15 MINUTE, txn_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM $clean_rows
    WHERE landed_at <= txn_timestamp + INTERVAL 7200 SECOND
)
SELECT channel, window_start, count(*) AS txn_count,
    count(*) FILTER (status = 'failed') AS failed_count, failed_count / txn_count AS failed_share,
    txn_count >= 10 AND 2 * failed_count > txn_count AS is_alarm
FROM windowed
GROUP BY channel, window_start
