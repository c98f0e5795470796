SELECT property, count(*) AS sentences, avg(sentiment) AS avg_sentiment, avg(rating) AS avg_rating,
       avg(sentiment) + avg(rating) AS review_score
FROM $graded_sentences
WHERE property IS NOT NULL
GROUP BY property
