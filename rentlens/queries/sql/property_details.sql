SELECT * FROM $property_topic_records
