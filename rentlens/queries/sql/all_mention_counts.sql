-- Per listed property and amenity: its mentions (tf), the amenity's properties (df),
-- and all mentions (n).
SELECT property, amenity, count(*) AS tf,
       count(*) OVER (PARTITION BY amenity) AS df,
       sum(count(*)) OVER () AS n
FROM property_amenity_map
WHERE amenity IS NOT NULL AND property IN (SELECT id FROM rental_property)
GROUP BY property, amenity
