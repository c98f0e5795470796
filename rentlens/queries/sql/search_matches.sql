SELECT id AS search_id, sort_by, min_score, property, minprice
FROM saved_search
JOIN $property_index ON minprice >= coalesce(min_price, 0)
    AND minprice <= coalesce(max_price, 'inf'::DOUBLE)
WHERE minprice > 0 AND (coalesce(len(zips), 0) = 0 OR list_contains(zips::VARCHAR[], zip))
