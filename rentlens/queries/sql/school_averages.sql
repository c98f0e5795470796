SELECT property, avg(no_of_students) AS avg_students, avg(rating) AS avg_rating
FROM $school_links_in_scope
GROUP BY property
