-- Each listing once per market it is scored in: the home ZIPs together, and its area.
SELECT 'home' AS market, property, price_range FROM $listings_in_scope
UNION ALL
SELECT floor(zip / 1000)::INTEGER::VARCHAR, id, price_range FROM rental_property
WHERE zip IS NOT NULL
