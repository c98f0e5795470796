SELECT id AS property, name, address, zip, price_range
FROM rental_property
WHERE zip IN (75252, 75080, 75082, 75074, 75093)
