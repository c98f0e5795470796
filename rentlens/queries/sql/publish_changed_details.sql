WITH wanted AS (
    SELECT * FROM $property_topic_records JOIN $record_encoding USING (topic, property)
),
published AS (
    FROM $latest_per_key WHERE topic IN ('name', 'address', 'zip', 'minprice', 'maxprice')
)
SELECT topic, property,
       CASE WHEN payload_hex IS NULL THEN 'insert' WHEN value_hex IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       text_value, num_value
FROM wanted FULL JOIN published USING (topic, property)
WHERE value_hex IS DISTINCT FROM payload_hex
