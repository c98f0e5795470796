SELECT source, property, raw,
       CASE WHEN raw IS NULL THEN 'missing'
            WHEN len(string_split(rtrim(raw, '-'), '-')) <> 2 THEN 'shape'
            WHEN NOT regexp_full_match(rtrim(raw, '-'), '\+?[0-9]+-\+?[0-9]+') THEN 'number'
            ELSE 'overflow' END AS reason
FROM (
    SELECT 'rental_property' AS source, id AS property, price_range AS raw FROM rental_property
    UNION ALL
    SELECT 'expenses', property, cost FROM expenses
)
ANTI JOIN $strict_ranges ON raw = text
