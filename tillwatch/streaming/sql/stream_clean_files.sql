SELECT * FROM $clean_landed_files
