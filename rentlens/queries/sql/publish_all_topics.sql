SELECT topic, count(*) AS records, count(DISTINCT property) AS properties,
       count(*) FILTER (text_value IS NULL AND num_value IS NULL) AS null_values,
       (coalesce(sum(strlen(text_value)), 0) + 8 * count(num_value))::BIGINT AS value_bytes
FROM (
    FROM $score_topic_records
    UNION ALL FROM $school_topic_records
    UNION ALL FROM $property_topic_records
)
GROUP BY topic
