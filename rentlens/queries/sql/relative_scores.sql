-- Each finite score as a share of the largest of its kind.
SELECT topic, property,
       CASE WHEN max(num_value) OVER by_topic > 0 THEN num_value / max(num_value) OVER by_topic
            ELSE 0 END AS ratio
FROM $score_topic_records
WHERE isfinite(num_value)
WINDOW by_topic AS (PARTITION BY topic)
