WITH rated AS (
    SELECT property, rating, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month
    FROM review
    WHERE rating BETWEEN 1 AND 5 AND posted_at IS NOT NULL
      AND property IN (SELECT id FROM rental_property)
),
months AS (
    SELECT property, month, count(*) AS reviews, avg(rating) AS avg_rating FROM rated GROUP BY ALL
)
SELECT months.*, count(*) AS reviews_12m, avg(rating) AS avg_rating_12m
FROM months
JOIN rated ON rated.property = months.property
          AND date_diff('month', rated.month, months.month) BETWEEN 0 AND 11
GROUP BY ALL
