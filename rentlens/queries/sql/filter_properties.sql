SELECT property, name, zip, minprice, maxprice, reviewscore, schoolrating
FROM $property_index
WHERE zip IN ('75080', '75252', '75074') AND minprice BETWEEN 800 AND 1800 AND maxprice <= 2500
  AND reviewscore >= 5 AND schoolrating >= 7
