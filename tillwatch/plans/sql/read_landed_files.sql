SELECT * EXCLUDE (file_path) FROM $uploaded_rows
