WITH banded AS (
    SELECT channel, transaction_date,
        (SELECT count(*) FROM range(1, 7) powers(power) WHERE amount >= 10 ** power) AS band
    FROM $clean_rows
    WHERE transaction_date IS NOT NULL
), counts AS (
    SELECT days.channel, days.transaction_date, days.band,
        count(*) FILTER (banded.transaction_date = days.transaction_date) AS today,
        count(*) FILTER (days.transaction_date - banded.transaction_date BETWEEN 1 AND 28)
            AS earlier
    FROM (SELECT DISTINCT channel, transaction_date, unnest(range(7)) AS band FROM banded) days
    LEFT JOIN banded ON banded.channel = days.channel AND banded.band = days.band
    GROUP BY ALL
), shares AS (
    SELECT *,
        (today + 0.5) / (sum(today) OVER channel_day + 3.5) AS today_share,
        (earlier + 0.5) / (sum(earlier) OVER channel_day + 3.5) AS earlier_share
    FROM counts
    WINDOW channel_day AS (PARTITION BY channel, transaction_date)
)
SELECT channel, transaction_date,
    sum(today)::BIGINT AS txn_count, sum(earlier)::BIGINT AS baseline_count,
    sum((today_share - earlier_share) * ln(today_share / earlier_share)) AS stability_index,
    stability_index > 0.25 AND least(txn_count, baseline_count) >= 100 AS is_drifting
FROM shares
GROUP BY channel, transaction_date
HAVING sum(earlier) > 0
