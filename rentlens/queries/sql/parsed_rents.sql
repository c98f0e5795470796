SELECT property, price_range, low, high, reason AS defect
FROM $rents_in_scope
LEFT JOIN $strict_ranges ON price_range = text
LEFT JOIN (FROM $malformed_ranges WHERE source = 'rental_property') USING (property)
