SELECT id AS school, name AS school_name, no_of_students, rating FROM school
