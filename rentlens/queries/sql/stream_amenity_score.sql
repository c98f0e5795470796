SELECT property, sum(tf)::BIGINT AS mentions, sum(weight) AS amenity_score
FROM $amenity_weights
GROUP BY property
