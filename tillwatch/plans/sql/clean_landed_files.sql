SELECT * EXCLUDE (file_path) FROM $clean_uploaded_rows
