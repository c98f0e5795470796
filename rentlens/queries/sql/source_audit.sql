WITH listed AS (SELECT id FROM rental_property),
readable AS (SELECT text FROM $strict_ranges)
SELECT 'rental_property' AS table_name,
       unnest(['null_zip', 'unpriced', 'bad_range', 'reversed_range']) AS rule,
       count(*) AS checked,
       unnest([count(*) - count(zip), count(*) FILTER (starts_with(price_range, '0-0')),
               count(*) - count(low), count(*) FILTER (low > high)]) AS violations
FROM rental_property LEFT JOIN $strict_ranges ON price_range = text
UNION ALL
SELECT 'property_amenity_map', unnest(['orphan', 'repeated', 'unknown_amenity']), count(*),
       count(*) - unnest([count(*) FILTER (property IN (FROM listed)),
                          count(DISTINCT (amenity, property)),
                          count(*) FILTER (amenity IN (SELECT id FROM amenity_catalog))])
FROM property_amenity_map
UNION ALL
SELECT 'expenses', unnest(['orphan', 'repeated', 'bad_range']), count(*),
       count(*) - unnest([count(*) FILTER (property IN (FROM listed)),
                          count(DISTINCT (cost, property, fee_type)),
                          count(*) FILTER (cost IN (FROM readable))])
FROM expenses
UNION ALL
SELECT 'review', unnest(['orphan', 'repeated', 'bad_rating']), count(*),
       count(*) - unnest([count(*) FILTER (property IN (FROM listed)),
                          count(DISTINCT (property, content, rating, reviewer, posted_at)),
                          count(*) FILTER (rating BETWEEN 1 AND 5)])
FROM review
UNION ALL
SELECT 'property_school', unnest(['orphan', 'repeated', 'unknown_school']), count(*),
       count(*) - unnest([count(*) FILTER (property IN (FROM listed)),
                          count(DISTINCT (school, property)),
                          count(*) FILTER (school IN (SELECT id FROM school))])
FROM property_school
UNION ALL
SELECT 'school', 'bad_rating', count(*), count(*) - count(*) FILTER (rating BETWEEN 1 AND 10)
FROM school
