WITH totals AS (
    SELECT property, name, zip, count(ratio)::INTEGER AS scores_used,
           coalesce(sum(0.25 * ratio), 0) AS total
    FROM $listings_in_scope LEFT JOIN $relative_scores USING (property)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(total, 9) DESC, property) AS position,
       row_number() OVER (PARTITION BY zip ORDER BY round(total, 9) DESC, property) AS zip_position
FROM totals
