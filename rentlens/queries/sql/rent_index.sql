WITH monthly AS (
    SELECT property, zip, date_trunc('month', seen_at)::DATE AS seen, low AS rent
    FROM $distinct_visits JOIN $strict_ranges ON price_range = text
    WHERE NOT removed AND low > 0 AND zip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property, seen ORDER BY seen_at DESC, crawl_id DESC) = 1
),
steps AS (
    SELECT zip, seen, rent / lag(rent) OVER in_time AS factor,
           date_diff('month', lag(seen) OVER in_time, seen) AS months
    FROM monthly
    WINDOW in_time AS (PARTITION BY property ORDER BY seen)
),
covered AS (
    SELECT zip, (seen - to_months(unnest(range(months))::INTEGER))::DATE AS month,
           ln(factor) / months AS growth
    FROM steps
)
SELECT zip, month, count(*) AS listings, exp(median(growth)) - 1 AS change,
       100 * exp(sum(median(growth)) OVER (PARTITION BY zip ORDER BY month)) AS rent_index
FROM covered
GROUP BY zip, month
