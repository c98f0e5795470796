WITH opened AS (
    SELECT property, zip, seen_at AS listed_at, crawl_id AS first_visit
    FROM $distinct_visits
    WHERE NOT removed AND zip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property ORDER BY seen_at, crawl_id) = 1
),
spells AS (
    SELECT opened.zip,
           min(seen_at) FILTER (removed AND (seen_at, crawl_id) > (listed_at, first_visit))
               AS gone_at,
           (epoch_us(coalesce(gone_at, max(seen_at))) - epoch_us(listed_at))
               // epoch_us(INTERVAL 7 DAYS) AS week
    FROM opened JOIN $distinct_visits USING (property)
    GROUP BY property, opened.zip, listed_at
),
weeks AS (
    SELECT zip, watched AS week, count(*) AS at_risk,
           count(gone_at) FILTER (spells.week = watched) AS delisted
    FROM spells, unnest(range(spells.week + 1)) AS each(watched)
    GROUP BY zip, watched
)
SELECT *, product(1 - delisted / at_risk) OVER (PARTITION BY zip ORDER BY week) AS still_listed
FROM weeks
