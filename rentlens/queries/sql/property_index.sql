SELECT property,
       max(text_value) FILTER (topic = 'name') AS name,
       max(text_value) FILTER (topic = 'address') AS address,
       max(text_value) FILTER (topic = 'zip') AS zip,
       max(num_value) FILTER (topic = 'minprice') AS minprice,
       max(num_value) FILTER (topic = 'maxprice') AS maxprice,
       max(num_value) FILTER (topic = 'amenity') AS amenity,
       max(num_value) FILTER (topic = 'expense') AS expense,
       max(num_value) FILTER (topic = 'reviewscore') AS reviewscore,
       max(num_value) FILTER (topic = 'schoolscore') AS schoolscore,
       max(text_value) FILTER (topic = 'schoolname') AS schoolname,
       max(num_value) FILTER (topic = 'schoolrating') AS schoolrating,
       updated_at
FROM $newest_records
GROUP BY property, updated_at
