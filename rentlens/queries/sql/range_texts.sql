SELECT price_range AS text FROM rental_property
UNION SELECT price_range FROM property_crawl
UNION SELECT cost FROM expenses
