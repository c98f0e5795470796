SELECT *
FROM (
    SELECT unnest(['name', 'address', 'zip', 'minprice', 'maxprice']) AS topic, id AS property,
           unnest([name, address, zip::VARCHAR]) AS text_value,
           unnest([NULL, NULL, NULL, minprice, maxprice]) AS num_value
    FROM rental_property LEFT JOIN $loose_ranges ON price_range = text
)
WHERE topic NOT LIKE '%price' OR num_value IS NOT NULL
