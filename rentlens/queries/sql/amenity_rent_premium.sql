WITH rents AS (
    SELECT property, rent / avg(rent) OVER (PARTITION BY zip) AS ratio
    FROM $known_rents
    WHERE rent IS NOT NULL AND zip IS NOT NULL
)
SELECT amenity, count(*) AS properties, avg(ratio) AS rent_with,
       ((SELECT sum(ratio) FROM rents) - sum(ratio))
           / nullif((SELECT count(*) FROM rents) - count(*), 0) AS rent_without
FROM $all_mention_counts JOIN rents USING (property)
GROUP BY amenity
