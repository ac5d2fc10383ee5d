SELECT * FROM $clean_transactions ORDER BY ALL NULLS FIRST LIMIT 5
