SELECT property, minprice, count(search_id) AS searches,
       count(*) FILTER (len(zips) > 0) AS zip_searches
FROM $property_index
LEFT JOIN $search_matches USING (property, minprice)
LEFT JOIN saved_search ON id = search_id
WHERE minprice > 0
GROUP BY ALL
