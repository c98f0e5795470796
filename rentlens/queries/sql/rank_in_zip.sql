SELECT topic, property, zip, score,
       rank() OVER (PARTITION BY topic, zip ORDER BY score DESC) AS zip_rank,
       count(*) OVER (PARTITION BY topic, zip) AS peers,
       (rank() OVER (PARTITION BY topic, zip ORDER BY score) - 1) / peers AS beats
FROM $published_scores
WHERE zip IS NOT NULL
