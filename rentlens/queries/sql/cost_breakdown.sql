WITH kinds AS (
    SELECT property, coalesce(nullif(lower(trim(fee_type, ' ')), ''), 'other') AS kind,
           count(*) AS items, sum(low) AS lows, sum(high) AS highs
    FROM $valid_fees
    GROUP BY ALL
)
SELECT id AS property, low AS rent_min, high AS rent_max,
       coalesce(sum(items), 0)::BIGINT AS fees,
       coalesce(sum(lows), 0)::BIGINT AS fees_min,
       coalesce(sum(highs), 0)::BIGINT AS fees_max,
       fees_max / nullif(high + fees_max, 0) AS fee_share,
       first(kind ORDER BY highs DESC, kind) AS top_fee
FROM rental_property
JOIN $strict_ranges ON price_range = text
LEFT JOIN kinds ON kinds.property = id
WHERE NOT starts_with(price_range, '0-0')
GROUP BY id, low, high
