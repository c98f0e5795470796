WITH visits AS (
    FROM property_crawl
    QUALIFY row_number() OVER (PARTITION BY property, seen_at ORDER BY crawl_id DESC) = 1
)
SELECT id AS review_id, review.property, rating, crawl_id, low AS rent
FROM review
ASOF LEFT JOIN visits ON visits.property = review.property AND posted_at >= seen_at
LEFT JOIN $strict_ranges ON text = CASE WHEN NOT removed THEN price_range END AND low > 0
