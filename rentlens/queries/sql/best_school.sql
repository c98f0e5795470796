SELECT property, school, school_name, rating, count(*) AS links,
       count(*) OVER (PARTITION BY property) AS tied,
       school = min(school) OVER (PARTITION BY property) AS is_first
FROM $best_school_links
GROUP BY property, school, school_name, rating
