WITH rents AS (
    SELECT market, property, low, high
    FROM $markets JOIN $strict_ranges ON price_range = text
    WHERE NOT starts_with(price_range, '0-0')
)
SELECT *, true AS is_rent FROM rents
UNION ALL
SELECT market, property, fees.low, fees.high, false FROM rents
JOIN $valid_fees fees USING (property)
