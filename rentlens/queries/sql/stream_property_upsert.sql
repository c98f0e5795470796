SELECT * FROM $property_upsert
