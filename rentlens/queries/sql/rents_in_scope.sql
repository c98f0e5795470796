SELECT property, price_range FROM $listings_in_scope WHERE substring(price_range, 1, 3) <> '0-0'
