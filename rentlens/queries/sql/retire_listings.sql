WITH retired AS (
    SELECT property AS gone, seen_at
    FROM $distinct_visits
    QUALIFY row_number() OVER (PARTITION BY property ORDER BY seen_at DESC, crawl_id DESC) = 1
        AND removed
)
SELECT gone AS property, seen_at AS removed_at,
       (SELECT count(*) FROM rental_property WHERE id = gone) AS listings,
       (SELECT count(*) FROM property_amenity_map WHERE property = gone) AS amenities,
       (SELECT count(*) FROM expenses WHERE property = gone) AS fees,
       (SELECT count(*) FROM review WHERE property = gone) AS reviews,
       (SELECT count(*) FROM property_school WHERE property = gone) AS school_links,
       (SELECT count(*) FROM $newest_records WHERE property = gone AND status <> 'tombstone')
           AS deletions
FROM retired
