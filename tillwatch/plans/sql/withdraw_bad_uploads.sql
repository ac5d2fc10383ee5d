-- Rows that agree in payer, time and amount get the same reason.
WITH before AS (
    SELECT DISTINCT account_from, txn_timestamp, amount, flag_reason
    FROM $flagged_uploaded_rows
    WHERE selection = 'all'
)
SELECT sound.* EXCLUDE (selection), sound.flag_reason IS NOT NULL AS is_flagged,
    before.flag_reason AS previous_reason
FROM $flagged_uploaded_rows AS sound
JOIN before ON sound.account_from = before.account_from AND sound.amount = before.amount
    AND sound.txn_timestamp IS NOT DISTINCT FROM before.txn_timestamp
WHERE sound.selection = 'sound'
