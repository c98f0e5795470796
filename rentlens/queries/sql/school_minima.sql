SELECT min(avg_students) AS smallest_avg_students, min(avg_rating) AS smallest_avg_rating
FROM $school_averages
