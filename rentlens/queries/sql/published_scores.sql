SELECT topic, property, num_value AS score, name, zip, minprice
FROM $newest_records JOIN $property_index USING (property)
WHERE topic IN ('amenity', 'expense', 'reviewscore', 'schoolscore') AND num_value IS NOT NULL
