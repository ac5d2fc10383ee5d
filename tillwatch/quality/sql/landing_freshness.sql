WITH arrivals AS (
    SELECT date_trunc('hour', landed_at) AS landing_hour, landed_at,
        date_diff('second', parsed_time, date_trunc('second', landed_at)) AS lag_seconds
    FROM $judged_rows
),
clock_hours AS (
    SELECT unnest(generate_series(min(landing_hour), max(landing_hour), INTERVAL 1 HOUR))
        AS landing_hour
    FROM arrivals
)
SELECT landing_hour, count(landed_at) AS row_count,
    count(landed_at) - count(lag_seconds) AS untimed_count,
    count(*) FILTER (lag_seconds > 3600) AS late_count,
    count(*) FILTER (lag_seconds < 0) AS early_count,
    max(lag_seconds) AS max_lag_seconds
FROM clock_hours LEFT JOIN arrivals USING (landing_hour)
GROUP BY ALL
