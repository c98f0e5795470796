SELECT * EXCLUDE (sent_at) FROM $decoded_records
