WITH prices AS (
    SELECT *, try(payload::BIT::DOUBLE) AS price
    FROM $distinct_records
    WHERE property IS NOT NULL AND octet_length(payload) = 8
),
low AS (FROM prices WHERE topic = 'minprice'),
high AS (
    FROM prices
    WHERE topic = 'maxprice'
    QUALIFY row_number() OVER (PARTITION BY property, sent_at ORDER BY log_offset) = 1
),
nearest AS (
    SELECT low.*,
           CASE WHEN high.sent_at <= low.sent_at + INTERVAL 60 SECOND THEN high END AS partner
    FROM low ASOF LEFT JOIN high ON low.property = high.property AND low.sent_at <= high.sent_at
)
SELECT log_offset AS min_offset, property, sent_at, price AS minprice,
       partner.log_offset AS max_offset, partner.price AS maxprice
FROM nearest
