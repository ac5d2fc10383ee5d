SELECT replace(full_date::VARCHAR, '-', '') AS date_id, full_date,
    day(full_date)::INT AS "day", month(full_date)::INT AS "month", year(full_date)::INT AS "year",
    quarter(full_date)::INT AS "quarter", dayname(full_date) AS day_of_week,
    isodow(full_date) >= 6 AS is_weekend,
    full_date IN (SELECT holiday_date FROM bank_holidays) AS is_holiday
FROM (SELECT DISTINCT transaction_date AS full_date FROM $clean_rows)
WHERE full_date IS NOT NULL
