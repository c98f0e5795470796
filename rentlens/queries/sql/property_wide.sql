SELECT property, name, address, zip::VARCHAR AS zip, minprice, maxprice,
       amenity_score AS amenity, expense_score AS expense, review_score AS reviewscore,
       school_score AS schoolscore, school_name AS schoolname, rating::DOUBLE AS schoolrating
FROM $listings_in_scope
LEFT JOIN $property_prices USING (property)
LEFT JOIN $amenity_score USING (property)
LEFT JOIN $expense_score USING (property)
LEFT JOIN $review_score USING (property)
LEFT JOIN $school_score USING (property)
LEFT JOIN (FROM $best_school WHERE is_first) USING (property)
