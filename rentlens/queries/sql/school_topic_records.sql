WITH best AS (SELECT * FROM $best_school_links SEMI JOIN $listings_in_scope USING (property))
SELECT 'schoolname' AS topic, property, school_name AS text_value, NULL::DOUBLE AS num_value
FROM best
UNION ALL
SELECT 'schoolrating', property, NULL, rating FROM best
