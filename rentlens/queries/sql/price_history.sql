WITH states AS (
    SELECT property, seen_at, crawl_id, removed,
           CASE WHEN NOT removed THEN price_range END AS price_range
    FROM $distinct_visits
),
marked AS (
    SELECT *, (lag(removed) OVER in_time IS DISTINCT FROM removed
               OR lag(price_range) OVER in_time IS DISTINCT FROM price_range)::INTEGER AS opens
    FROM states
    WINDOW in_time AS (PARTITION BY property ORDER BY seen_at, crawl_id)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY property ORDER BY seen_at, crawl_id)::BIGINT AS version
    FROM marked
)
SELECT property, version, removed, price_range, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY property ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY property, version, removed, price_range
