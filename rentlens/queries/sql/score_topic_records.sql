SELECT topic, property, NULL::VARCHAR AS text_value, num_value
FROM (
    SELECT property, unnest(['amenity', 'expense', 'reviewscore', 'schoolscore']) AS topic,
           unnest([amenity, expense, reviewscore, schoolscore]) AS num_value
    FROM $property_wide
)
WHERE num_value IS NOT NULL
