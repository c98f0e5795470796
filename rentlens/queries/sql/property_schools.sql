SELECT school, property, count(*) AS links, no_of_students, rating FROM $school_links_in_scope
GROUP BY ALL
