WITH scores AS (
    SELECT topic, property, num_value AS score
    FROM $decoded_records
    WHERE topic IN ('amenity', 'expense', 'reviewscore', 'schoolscore')
      AND epoch_us(sent_at) < epoch_us(TIMESTAMP '2024-12-01')
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, property)
),
outcomes AS (
    SELECT property, sum(rating) AS stars, count(*) AS ratings
    FROM review
    WHERE rating BETWEEN 1 AND 5 AND epoch_us(posted_at) >= epoch_us(TIMESTAMP '2024-12-01')
    GROUP BY property
),
tested AS (
    SELECT topic, zip, property, score, stars, ratings
    FROM scores JOIN outcomes USING (property) JOIN rental_property ON id = property
    WHERE score IS NOT NULL AND zip IS NOT NULL
)
SELECT better.topic, better.zip, count(DISTINCT better.property) AS properties,
       count(worse.property) AS pairs,
       count(*) FILTER (better.score > worse.score) AS concordant,
       count(*) FILTER (better.score = worse.score) AS tied,
       (concordant + tied / 2) / nullif(pairs, 0) AS concordance
FROM tested better LEFT JOIN tested worse
  ON better.topic = worse.topic AND better.zip = worse.zip
 AND better.stars * worse.ratings > worse.stars * better.ratings
GROUP BY better.topic, better.zip
