SELECT level,
       CASE WHEN level IN ('zip_band', 'zip') THEN own_zip ELSE 'all' END AS zip,
       CASE WHEN level IN ('zip_band', 'band') THEN own_band ELSE 'all' END AS band,
       count(*) AS properties, avg(amenity) AS avg_amenity, avg(expense) AS avg_expense,
       avg(reviewscore) AS avg_reviewscore, avg(schoolscore) AS avg_schoolscore
FROM (
    SELECT unnest(['zip_band', 'zip', 'band', 'total']) AS level, zip AS own_zip,
           CASE WHEN minprice > 0 THEN least(floor(minprice / 250), 20)::INTEGER::VARCHAR
                ELSE 'unpriced' END AS own_band,
           amenity, expense, reviewscore, schoolscore
    FROM $property_index
    WHERE zip IS NOT NULL
)
GROUP BY ALL
