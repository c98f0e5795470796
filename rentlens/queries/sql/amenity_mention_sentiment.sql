WITH phrases AS (
    SELECT id, lower(array_to_string(regexp_extract_all(name, '[A-Za-z]+'), ' ')) AS phrase
    FROM amenity_catalog
    WHERE regexp_matches(name, '[A-Za-z]')
),
texts AS (
    SELECT property, sentiment, ' ' || array_to_string(words, ' ') || ' ' AS text,
           unnest(list_distinct(words)) AS word
    FROM $graded_sentences
)
SELECT id AS amenity, count(*) AS mentions, count(DISTINCT property) AS properties,
       count(*) FILTER (sentiment < 2) AS negative, avg(sentiment) AS avg_sentiment
FROM phrases
JOIN texts ON word = split_part(phrase, ' ', 1) AND contains(text, ' ' || phrase || ' ')
GROUP BY id
