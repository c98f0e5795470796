SELECT property,
       row_number() OVER (PARTITION BY property ORDER BY round(weight, 9) DESC, amenity)::INTEGER
           AS position,
       amenity, tf, weight,
       weight / nullif(sum(weight) OVER (PARTITION BY property), 0) AS share
FROM (SELECT *, tf * ln(n // df) AS weight FROM $all_mention_counts)
QUALIFY position <= 3
