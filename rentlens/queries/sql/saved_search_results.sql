SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY score DESC, found.property)::INTEGER
           AS position,
       found.property, score, found.minprice
FROM $search_matches found
JOIN $published_scores scores ON scores.property = found.property AND topic = sort_by
WHERE min_score IS NULL OR score >= min_score
QUALIFY position <= 10
