SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY score DESC, property)::INTEGER AS position,
       property, score, name, zip
FROM $published_scores
QUALIFY position <= 100
