SELECT crawl_id, topic, property,
       CASE WHEN NOT removed THEN as_text END AS text_value,
       CASE WHEN NOT removed THEN as_number END AS num_value
FROM (
    SELECT crawl_id, property, removed,
           unnest(['name', 'address', 'zip', 'minprice', 'maxprice']) AS topic,
           unnest([name, address, zip::VARCHAR]) AS as_text,
           unnest([NULL, NULL, NULL, minprice, maxprice]) AS as_number
    FROM (SELECT DISTINCT * FROM property_crawl) LEFT JOIN $loose_ranges ON price_range = text
)
WHERE removed OR topic NOT LIKE '%price' OR as_number IS NOT NULL
