SELECT property,
       max(min_total) OVER () / min_total::DOUBLE AS min_ratio,
       max(max_total) OVER () / max_total::DOUBLE AS max_ratio
FROM $expense_totals
