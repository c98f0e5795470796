SELECT DISTINCT property, amenity FROM $mentions_in_scope WHERE amenity IS NOT NULL
