WITH records AS $score_records,
days AS (SELECT topic, day, count(DISTINCT property) AS updated FROM records GROUP BY ALL),
standing AS (
    SELECT days.*, property, first(num_value ORDER BY log_offset DESC) AS score
    FROM days JOIN records ON records.topic = days.topic AND records.day <= days.day
    GROUP BY ALL
)
SELECT topic, day, updated, count(score) AS properties, avg(score) AS avg_score FROM standing
GROUP BY ALL
