SELECT property, amenity, count(*) AS tf FROM $mentions_in_scope WHERE amenity IS NOT NULL
GROUP BY ALL
