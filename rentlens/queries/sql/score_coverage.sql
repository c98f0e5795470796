WITH gaps AS (
    SELECT zip,
           NOT EXISTS (FROM property_amenity_map WHERE property = p.id AND amenity IS NOT NULL)
               AS amenities,
           NOT EXISTS (FROM $strict_ranges
                       WHERE text = price_range AND NOT starts_with(text, '0-0')) AS price,
           NOT EXISTS (FROM $valid_fees WHERE property = p.id) AS fees,
           NOT EXISTS (FROM review WHERE property = p.id AND rating IS NOT NULL
                                     AND regexp_matches(content, '[^.!?[:space:]]')) AS reviews,
           NOT EXISTS (FROM $all_school_links WHERE property = p.id) AS schools
    FROM rental_property p
    WHERE zip IS NOT NULL
)
SELECT zip, count(*) AS properties,
       count(*) FILTER (amenities) AS no_amenities, count(*) FILTER (price) AS no_price,
       count(*) FILTER (fees) AS no_fees, count(*) FILTER (reviews) AS no_reviews,
       count(*) FILTER (schools) AS no_schools,
       count(*) FILTER (NOT (amenities OR price OR fees OR reviews OR schools)) AS complete
FROM gaps
GROUP BY zip
