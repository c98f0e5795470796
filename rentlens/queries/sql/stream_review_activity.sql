SELECT zip, make_timestamp(week * 604800000000) AS window_start, count(*) AS reviews,
       count(*) FILTER (rating IN (1, 2)) AS low_ratings,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM (
    SELECT zip, rating, floor(epoch_us(posted_at) / 604800000000)::BIGINT - unnest(range(4)) AS week
    FROM review JOIN rental_property ON property = rental_property.id
    WHERE zip IS NOT NULL AND posted_at IS NOT NULL
)
GROUP BY zip, week
