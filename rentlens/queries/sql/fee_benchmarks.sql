WITH listings AS (
    SELECT id AS property, zip, count(*) OVER (PARTITION BY zip) AS neighbours
    FROM rental_property
    WHERE zip IS NOT NULL
),
charged AS (
    SELECT property, coalesce(nullif(lower(trim(fee_type, ' ')), ''), 'other') AS kind,
           sum(high)::DOUBLE AS fee
    FROM $valid_fees
    GROUP BY ALL
)
SELECT zip, kind AS fee_type, count(*) AS properties, count(*) / neighbours AS share,
       median(fee) AS median_fee
FROM charged JOIN listings USING (property)
GROUP BY zip, kind, neighbours
