SELECT property, sum(weight) AS amenity_score FROM $amenity_weights GROUP BY property
