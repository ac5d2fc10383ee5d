WITH counts AS (
    SELECT file_path,
        count(*) FILTER (line_no = 1 AND list_transform(fields, lambda field: lower(field)) = [
            'transaction_id', 'timestamp', 'customer_id', 'account_from', 'account_to', 'amount',
            'transaction_type', 'channel', 'status', 'city']) > 0 AS header_ok,
        count(*) FILTER (line_no > 1) AS data_lines,
        count(*) FILTER (line_no > 1 AND len(fields) < 10) AS short_lines,
        count(*) FILTER (line_no > 1 AND len(fields) > 10) AS long_lines,
        count(*) FILTER (line_no > 1 AND fields[6] IS NOT NULL AND amount IS NULL) AS bad_amounts
    FROM landing_files LEFT JOIN $upload_lines USING (file_path)
    GROUP BY ALL
)
SELECT counts.*,
    if(data_lines > 0, nullif(min(file_path) OVER (PARTITION BY csv_text), file_path), NULL)
        AS copy_of
FROM counts JOIN landing_files USING (file_path)
