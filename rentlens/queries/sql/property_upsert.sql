SELECT property AS id, name, address, zip, price_range, seen_at
FROM $distinct_visits
QUALIFY row_number() OVER (PARTITION BY property ORDER BY seen_at DESC, crawl_id DESC) = 1
    AND NOT removed
UNION ALL
SELECT id, name, address, zip, price_range, NULL
FROM rental_property
WHERE id NOT IN (SELECT property FROM property_crawl)
