WITH typed AS (
    SELECT *,
           topic IN ('name', 'address', 'zip', 'schoolname') AS is_text,
           topic IN ('amenity', 'expense', 'reviewscore', 'schoolscore', 'schoolrating',
                     'minprice', 'maxprice') AS is_number,
           CASE WHEN is_text THEN try(decode(payload)) END AS as_text,
           CASE WHEN is_number AND octet_length(payload) = 8
                THEN payload::BIT::DOUBLE END AS as_number
    FROM $distinct_records
)
SELECT topic, log_offset, property, sent_at,
       CASE WHEN NOT (is_text OR is_number) THEN 'unknown_topic'
            WHEN property IS NULL THEN 'no_key'
            WHEN payload IS NULL THEN 'tombstone'
            WHEN as_text IS NULL AND as_number IS NULL THEN 'undecodable'
            WHEN NOT isfinite(as_number) THEN 'not_finite'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN as_number END AS num_value,
       CASE WHEN status = 'ok' THEN as_text END AS text_value
FROM typed
