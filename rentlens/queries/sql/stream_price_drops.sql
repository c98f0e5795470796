SELECT crawl_id, property, seen_at, low AS rent,
       lag(low) OVER (PARTITION BY property ORDER BY seen_at, crawl_id) AS previous_rent
FROM $distinct_visits JOIN $strict_ranges ON price_range = text
WHERE NOT removed AND low > 0
QUALIFY rent * 100 <= previous_rent * 95
