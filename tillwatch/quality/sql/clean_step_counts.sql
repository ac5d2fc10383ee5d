SELECT step_no, step_name,
    (SELECT count(*) FROM $judged_rows WHERE coalesce(failed_step, 6) > step_no) AS rows_left,
    (SELECT count(*) FROM $judged_rows WHERE failed_step = step_no) AS rows_dropped
FROM (VALUES (0, 'raw'), (1, 'required_fields'), (2, 'positive_amount'), (3, 'different_accounts'),
    (4, 'valid_status'), (5, 'valid_channel')) AS steps(step_no, step_name)
