SELECT *, max(sent_at) OVER (PARTITION BY property) AS updated_at
FROM $decoded_records
WHERE status NOT IN ('unknown_topic', 'no_key')
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, property)
