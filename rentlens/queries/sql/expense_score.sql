SELECT *,
       max(min_total) OVER () / min_total::DOUBLE
           + max(max_total) OVER () / max_total::DOUBLE AS expense_score
FROM $expense_totals
