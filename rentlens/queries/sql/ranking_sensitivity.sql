WITH weightings AS (
    SELECT property, topic, ratio, unnest(range(5)) AS weighting,
           unnest([NULL, 'amenity', 'expense', 'reviewscore', 'schoolscore']) AS stressed
    FROM $listings_in_scope LEFT JOIN $relative_scores USING (property)
),
totals AS (
    SELECT property, weighting,
           coalesce(sum(ratio * CASE WHEN stressed IS NULL THEN 0.25
                                     WHEN stressed = topic THEN 0.55 ELSE 0.15 END), 0) AS total
    FROM weightings
    GROUP BY ALL
),
places AS (
    SELECT *, row_number() OVER best_first AS place
    FROM totals
    WINDOW best_first AS (PARTITION BY weighting ORDER BY round(total, 9) DESC, property)
)
SELECT property, max(place) FILTER (weighting = 0) AS position,
       min(place) AS best_position, max(place) AS worst_position,
       ['even', 'amenity_score', 'expense_score', 'review_score', 'school_score']
           [first(weighting ORDER BY place, weighting) + 1] AS best_with
FROM places
GROUP BY property
