SELECT *, tf * idf AS weight
FROM (
    SELECT market, property, amenity, count(*) AS tf,
           ln(sum(count(*)) OVER (PARTITION BY market)
              // count(*) OVER (PARTITION BY market, amenity)) AS idf
    FROM property_amenity_map JOIN $markets USING (property)
    WHERE amenity IS NOT NULL
    GROUP BY market, property, amenity
)
