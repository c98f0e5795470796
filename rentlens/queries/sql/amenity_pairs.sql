WITH held AS $all_mention_counts
SELECT a.amenity AS amenity_a, b.amenity AS amenity_b, count(*) AS together,
       count(*) / (a.df + b.df - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT property) FROM held) / (a.df * b.df) AS lift
FROM held a JOIN held b ON a.property = b.property AND a.amenity < b.amenity
GROUP BY a.amenity, b.amenity, a.df, b.df
HAVING count(*) >= 5
