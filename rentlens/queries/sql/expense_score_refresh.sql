WITH totals AS (
    SELECT id AS property,
           rents.low + coalesce(sum(fees.low), 0) AS min_total,
           rents.high + coalesce(sum(fees.high), 0) AS max_total
    FROM $property_upsert
    JOIN $strict_ranges rents ON price_range = text
    LEFT JOIN $valid_fees fees ON fees.property = id
    WHERE zip IN (75252, 75080, 75082, 75074, 75093) AND NOT starts_with(price_range, '0-0')
    GROUP BY id, rents.low, rents.high
),
fresh AS (
    SELECT *,
           max(min_total) OVER () / min_total::DOUBLE
               + max(max_total) OVER () / max_total::DOUBLE AS expense_score
    FROM totals
)
SELECT property,
       CASE WHEN former.min_total IS NULL THEN 'added'
            WHEN fresh.min_total IS NULL THEN 'dropped'
            WHEN former.min_total = fresh.min_total
                AND former.max_total = fresh.max_total THEN 'kept'
            ELSE 'repriced' END AS change,
       former.expense_score AS old_score, fresh.expense_score AS new_score
FROM $expense_score former FULL JOIN fresh USING (property)
