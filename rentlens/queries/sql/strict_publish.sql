SELECT job, property, reason, count(*) AS faults
FROM (
    SELECT 'amenity_score' AS job, property, 'null_amenity' AS reason
    FROM $mentions_in_scope WHERE amenity IS NULL
    UNION ALL
    SELECT 'expense_score', property, 'bad_rent'
    FROM $rents_in_scope ANTI JOIN $strict_ranges ON price_range = text
    UNION ALL
    SELECT 'expense_score', property, 'bad_fee'
    FROM $fees_in_scope ANTI JOIN $strict_ranges ON cost = text
    UNION ALL
    SELECT 'review_score', property, 'null_score' FROM $review_score WHERE review_score IS NULL
    UNION ALL
    SELECT 'school_score', property, 'null_score' FROM $school_score WHERE school_score IS NULL
    UNION ALL
    SELECT 'property_details', property, 'bad_price' FROM $property_prices WHERE minprice IS NULL
)
GROUP BY ALL
