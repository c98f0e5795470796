WITH published AS (
    SELECT topic, property, status, num_value AS old,
           CASE WHEN length(payload_hex) = 16 THEN unhex(payload_hex)::BIT::DOUBLE END AS as_sent
    FROM $newest_records JOIN $latest_per_key USING (topic, property)
    WHERE topic IN ('amenity', 'expense', 'reviewscore', 'schoolscore')
)
SELECT topic, property,
       CASE WHEN status IS NULL THEN 'insert' WHEN num_value IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       text_value, num_value
FROM $score_topic_records FULL JOIN published USING (topic, property)
WHERE (as_sent = num_value OR abs(old - num_value) < 0.001 * abs(num_value)) IS NOT TRUE
  AND property NOT IN (SELECT id FROM rental_property ANTI JOIN $listings_in_scope ON id = property)
