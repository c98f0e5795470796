WITH amenities AS (
    SELECT market, property, sum(weight) AS amenity_score FROM $market_amenity_weights GROUP BY ALL
),
costs AS (
    SELECT market, property,
           max(sum(low)) OVER peers / sum(low)::DOUBLE
               + max(sum(high)) OVER peers / sum(high)::DOUBLE AS expense_score
    FROM $market_cost_items
    GROUP BY market, property
    WINDOW peers AS (PARTITION BY market)
),
schools AS (
    SELECT market, property,
           avg(no_of_students) / min(avg(no_of_students)) OVER peers
               + avg(rating) / min(avg(rating)) OVER peers AS school_score
    FROM $all_school_links JOIN $markets USING (property)
    GROUP BY market, property
    WINDOW peers AS (PARTITION BY market)
)
SELECT property, try_cast(market AS INTEGER) AS area,
       amenity_score, expense_score, review_score, school_score
FROM $markets
LEFT JOIN amenities USING (market, property)
LEFT JOIN costs USING (market, property)
LEFT JOIN schools USING (market, property)
LEFT JOIN $all_review_scores USING (property)
WHERE market <> 'home'
