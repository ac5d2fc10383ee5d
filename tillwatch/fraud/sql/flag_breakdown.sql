SELECT flag_reason, count(*) AS flagged_count,
    rank() OVER (ORDER BY count(*) DESC)::INT AS reason_rank
FROM $ruled_rows
WHERE is_flagged
GROUP BY flag_reason
