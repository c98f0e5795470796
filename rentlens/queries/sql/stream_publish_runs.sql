WITH marked AS (
    SELECT *, coalesce(sent_at > lag(sent_at) OVER in_time + INTERVAL 60 MINUTE, true)::INTEGER
        AS opens
    FROM $distinct_records
    WINDOW in_time AS (PARTITION BY topic ORDER BY sent_at)
)
SELECT topic, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS records,
       count(DISTINCT property) AS properties, count(*) - count(property) AS keyless,
       count(property) - count(DISTINCT property) AS resent
FROM (SELECT *, sum(opens) OVER (PARTITION BY topic ORDER BY sent_at) AS run FROM marked)
GROUP BY topic, run
