WITH documents AS (
    SELECT id AS property, regexp_extract_all(concat_ws(' ', name, address), '[\pL\pN]+') AS words
    FROM rental_property
),
postings AS (
    SELECT property, length, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT property, len(words) AS length, lower(unnest(words)) AS term FROM documents)
    GROUP BY property, length, term
),
terms AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS needed
    FROM (
        SELECT DISTINCT id AS search_id,
               lower(unnest(regexp_extract_all(keywords, '[\pL\pN]+'))) AS term
        FROM saved_search
    )
),
matches AS (
    SELECT search_id, property,
           sum(ln(1 + ((SELECT count(*) FROM documents) - df + 0.5) / (df + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM documents))))
                   AS relevance
    FROM terms JOIN postings USING (term)
    GROUP BY search_id, property, needed
    HAVING count(*) = needed
)
SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id ORDER BY round(relevance, 9) DESC, property
       )::INTEGER AS position,
       property, relevance
FROM matches
QUALIFY position <= 10
