SELECT count(*) AS total_count, count(*) FILTER (is_flagged) AS flagged_count,
    total_count - flagged_count AS clean_count,
    round(100 * flagged_count / nullif(total_count, 0), 2) AS flag_rate
FROM $ruled_rows
