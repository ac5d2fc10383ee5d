SELECT * EXCLUDE (landed_at) FROM $clean_rows
