SELECT property, school, rating, max(rating) OVER (PARTITION BY property) AS best_rating
FROM $property_schools
