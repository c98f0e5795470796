SELECT id AS property, zip, low AS rent
FROM rental_property LEFT JOIN $strict_ranges ON price_range = text AND low > 0
