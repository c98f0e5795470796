WITH marked AS (
    SELECT *, nullif(min(id) OVER same, id) AS original
    FROM review
    WINDOW same AS (PARTITION BY property, reviewer, posted_at, rating, content)
),
extreme AS (
    SELECT id, property, rating, epoch_us(posted_at) AS posted
    FROM marked
    WHERE original IS NULL AND rating IN (1, 5) AND posted_at IS NOT NULL
),
counted AS (
    SELECT one.id,
           count(*) FILTER (abs(one.posted - two.posted) <= epoch_us(INTERVAL 14 DAYS)) AS nearby,
           count(*) FILTER (abs(one.posted - two.posted) <= epoch_us(INTERVAL 90 DAYS))
               AS background
    FROM extreme one JOIN extreme two USING (property, rating)
    GROUP BY one.id
)
SELECT id AS review_id, property,
       CASE WHEN original IS NOT NULL THEN 'copy'
            WHEN nearby >= 3 AND 2 * nearby > background THEN 'burst'
            ELSE 'kept' END AS verdict,
       original, nearby, background
FROM marked LEFT JOIN counted USING (id)
