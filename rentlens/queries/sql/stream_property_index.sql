SELECT * EXCLUDE (updated_at) FROM $property_index
