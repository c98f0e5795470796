SELECT property, avg_students, avg_rating,
       avg_students / min(avg_students) OVER () + avg_rating / min(avg_rating) OVER ()
           AS school_score,
       rating AS best_rating, coalesce(links, 0) AS best_links
FROM $school_averages
LEFT JOIN (SELECT property, rating, count(*) AS links
           FROM $best_school_links GROUP BY ALL) USING (property)
