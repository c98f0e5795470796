SELECT rating, tone, count(*) AS reviews, sum(length)::BIGINT AS sentences,
       count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM (
    SELECT rating, count(*) AS length,
           ((2 * sum(sentiment) + count(*)) // (2 * count(*)))::INTEGER AS tone
    FROM $graded_sentences
    WHERE rating IS NOT NULL
    GROUP BY review_id, rating
)
GROUP BY rating, tone
