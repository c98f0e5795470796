WITH best AS (
    FROM $property_ranking JOIN $duplicate_listing_groups USING (property)
    QUALIFY position = min(position) OVER (PARTITION BY group_id)
)
SELECT row_number() OVER (ORDER BY position) AS position,
       property, name, zip, total, group_size AS listings
FROM best
