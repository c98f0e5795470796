-- Every sentence of every review, with its words and its word-list sentiment.
WITH split AS (
    SELECT id, property, rating,
           [regexp_replace(piece, '\A[[:space:]]+|[[:space:]]+\z', '', 'g')
            FOR piece IN regexp_split_to_array(content, '[.!?]+')
            IF regexp_matches(piece, '[^[:space:]]')] AS pieces
    FROM review
),
sentences AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(sentence, '[A-Za-z]+')] AS words
    FROM (
        SELECT id AS review_id, generate_subscripts(pieces, 1)::INTEGER AS position,
               property, rating, unnest(pieces) AS sentence
        FROM split
    )
),
balances AS (
    SELECT review_id, position, sum(polarity) AS balance
    FROM (SELECT review_id, position, unnest(words) AS word FROM sentences)
    JOIN sentiment_word USING (word)
    GROUP BY ALL
)
SELECT sentences.*, least(4, greatest(0, 2 + coalesce(balance, 0)))::INTEGER AS sentiment
FROM sentences LEFT JOIN balances USING (review_id, position)
