SELECT topic, property, log_offset, sent_at, hex(payload) AS payload_hex,
       count(*) OVER same_key - 1 AS superseded
FROM $distinct_records
WHERE property IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, property)
QUALIFY log_offset = max(log_offset) OVER same_key AND payload IS NOT NULL
