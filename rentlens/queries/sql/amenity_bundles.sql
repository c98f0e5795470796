WITH RECURSIVE
held AS $all_mention_counts,
everyone AS (SELECT count(DISTINCT property) AS p FROM held),
common AS (SELECT property, amenity FROM held WHERE df >= 20 AND df * 50 >= (FROM everyone)),
bundles AS (
    SELECT property, [amenity] AS items FROM common
    UNION ALL
    SELECT property, items
    FROM (
        SELECT property, list_append(items, amenity) AS items,
               count(*) OVER (PARTITION BY bundles.items, amenity) AS holders
        FROM bundles JOIN common USING (property)
        WHERE amenity > bundles.items[-1] AND len(bundles.items) < 5
    )
    WHERE holders >= 20 AND holders * 50 >= (FROM everyone)
)
SELECT array_to_string(items, ',') AS bundle, len(items)::INTEGER AS size,
       count(*) AS properties, count(*) / (FROM everyone) AS support
FROM bundles
WHERE len(items) > 1
GROUP BY items
