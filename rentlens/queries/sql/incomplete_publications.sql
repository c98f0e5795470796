WITH marked AS (
    SELECT *, coalesce(sent_at > lag(sent_at) OVER in_time + INTERVAL 10 MINUTE, true)::INTEGER
        AS opens
    FROM $distinct_records
    WHERE property IS NOT NULL AND topic IN ('address', 'maxprice', 'minprice', 'name', 'zip')
    WINDOW in_time AS (PARTITION BY property ORDER BY sent_at)
),
sends AS (
    SELECT property, min(sent_at) AS started_at, count(*) AS records, list(topic) AS topics
    FROM (SELECT *, sum(opens) OVER (PARTITION BY property ORDER BY sent_at) AS send FROM marked)
    GROUP BY property, send
)
SELECT property, started_at, records,
       array_to_string([topic FOR topic IN ['address', 'maxprice', 'minprice', 'name', 'zip']
                        IF NOT list_contains(topics, topic)], ',') AS missing
FROM sends
WHERE list_unique(topics) < 5
