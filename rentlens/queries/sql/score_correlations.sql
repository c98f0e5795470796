WITH scores AS $published_scores,
topics AS (SELECT unnest(['amenity', 'expense', 'reviewscore', 'schoolscore']) AS topic),
ranked AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, a.score AS x, b.score AS y,
           rank() OVER (PARTITION BY a.topic, b.topic ORDER BY a.score)
               + (count(*) OVER (PARTITION BY a.topic, b.topic, a.score) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY a.topic, b.topic ORDER BY b.score)
               + (count(*) OVER (PARTITION BY a.topic, b.topic, b.score) - 1) / 2 AS y_rank
    FROM scores a JOIN scores b USING (property)
)
SELECT topic_a, topic_b, count(x) AS properties,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN corr(x_rank, y_rank) END AS spearman
FROM (SELECT a.topic AS topic_a, b.topic AS topic_b
      FROM topics a JOIN topics b ON a.topic < b.topic)
LEFT JOIN ranked USING (topic_a, topic_b)
GROUP BY topic_a, topic_b
