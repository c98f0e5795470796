SELECT id AS school, rating, count(property) AS properties, count(rent) AS priced,
       median(rent::DOUBLE) AS median_rent,
       first(property ORDER BY rent, property) FILTER (rent IS NOT NULL) AS cheapest
FROM school
LEFT JOIN (SELECT DISTINCT * FROM property_school JOIN $known_rents USING (property)) served
       ON served.school = id
GROUP BY id, rating
