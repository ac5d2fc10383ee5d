SELECT * FROM $upsert_transactions WHERE status = 'success' AND txn_timestamp IS NOT NULL
