SELECT *, rank() OVER (PARTITION BY topic ORDER BY old_score DESC) AS old_rank,
       rank() OVER (PARTITION BY topic ORDER BY new_score DESC) AS new_rank,
       old_rank - new_rank AS gain
FROM (
    SELECT topic, property,
           first(num_value ORDER BY log_offset DESC) FILTER (day < DATE '2024-10-01') AS old_score,
           first(num_value ORDER BY log_offset DESC) AS new_score
    FROM $score_records
    GROUP BY topic, property
)
WHERE old_score IS NOT NULL AND new_score IS NOT NULL
