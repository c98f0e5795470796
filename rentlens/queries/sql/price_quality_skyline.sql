WITH candidates AS (
    SELECT property, zip, minprice, reviewscore, schoolscore
    FROM $property_index
    WHERE zip IS NOT NULL AND minprice > 0 AND reviewscore IS NOT NULL AND schoolscore IS NOT NULL
)
SELECT *
FROM candidates a
ANTI JOIN candidates b
       ON b.zip = a.zip
      AND b.minprice <= a.minprice AND b.reviewscore >= a.reviewscore
      AND b.schoolscore >= a.schoolscore
      AND (b.minprice < a.minprice OR b.reviewscore > a.reviewscore
          OR b.schoolscore > a.schoolscore)
