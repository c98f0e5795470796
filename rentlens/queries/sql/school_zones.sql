WITH RECURSIVE
links AS (SELECT DISTINCT property, school, rating FROM $all_school_links),
edges AS (SELECT DISTINCT a.school AS a, b.school AS b FROM links a JOIN links b USING (property)),
reached(origin, school) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN edges ON school = a WHERE b > origin
),
zones AS (SELECT school, min(origin) AS zone FROM reached GROUP BY school),
figures AS (
    SELECT zone, count(*) AS zone_schools, avg(rating) AS zone_rating
    FROM zones JOIN $school_directory USING (school)
    GROUP BY zone
)
SELECT property, zone, count(*) OVER (PARTITION BY zone) AS zone_properties, zone_schools,
       zone_rating
FROM (SELECT DISTINCT property, zone FROM links JOIN zones USING (school))
JOIN figures USING (zone)
