SELECT * FROM $flag_transactions
