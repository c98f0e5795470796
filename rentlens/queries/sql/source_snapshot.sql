WITH listings AS $listings_in_scope,
links AS (SELECT * FROM property_school SEMI JOIN listings USING (property)),
keys AS (
    SELECT 'rental_property' AS table_name, id AS key FROM rental_property
    UNION ALL SELECT 'property_amenity_map', property FROM property_amenity_map
    UNION ALL SELECT 'expenses', property FROM expenses
    UNION ALL SELECT 'review', property FROM review
    UNION ALL SELECT 'property_school', property FROM property_school
),
marked AS (
    SELECT *, key IN (SELECT property FROM listings) AS kept FROM keys
    UNION ALL
    SELECT 'school', id, id IN (SELECT links.school FROM links) FROM school
)
SELECT table_name, count(marked.table_name) AS rows_read, count(*) FILTER (kept) AS rows_kept,
       count(DISTINCT key) FILTER (kept) AS keys_kept
FROM unnest(['rental_property', 'property_amenity_map', 'expenses', 'review',
             'property_school', 'school'])
     AS every_table(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY ALL
