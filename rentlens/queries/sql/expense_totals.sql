SELECT property, sum(low)::BIGINT AS min_total, sum(high)::BIGINT AS max_total
FROM $cost_items
GROUP BY property
