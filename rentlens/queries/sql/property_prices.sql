SELECT property, minprice, maxprice FROM $listings_in_scope
LEFT JOIN $loose_ranges ON price_range = text
