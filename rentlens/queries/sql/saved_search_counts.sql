SELECT id AS search_id, count(property) AS matches, min(minprice) AS cheapest,
       avg(minprice) AS avg_price
FROM saved_search LEFT JOIN $search_matches found ON found.search_id = id
GROUP BY id
