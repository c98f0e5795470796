SELECT count(amenity) AS mentions FROM $mentions_in_scope
