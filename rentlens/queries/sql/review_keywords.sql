WITH counts AS (
    SELECT property, lower(token) AS word, count(*) AS tf
    FROM (SELECT property, unnest(regexp_extract_all(content, '[A-Za-z]+')) AS token FROM review)
    WHERE property IN (SELECT id FROM rental_property)
    GROUP BY ALL
),
weights AS (
    SELECT *,
           tf * ln((SELECT count(DISTINCT property) FROM counts)
                   / count(*) OVER (PARTITION BY word)) AS weight
    FROM counts
)
SELECT property,
       row_number() OVER (PARTITION BY property ORDER BY round(weight, 6) DESC, word)::INTEGER
           AS position,
       word, tf, weight
FROM weights
QUALIFY position <= 5
