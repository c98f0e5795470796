SELECT amenity, name, sum(tf)::BIGINT AS mentions, df AS properties, ln(n // df) AS idf
FROM $all_mention_counts LEFT JOIN amenity_catalog ON amenity = id
GROUP BY amenity, name, df, n
