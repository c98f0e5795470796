SELECT max(min_total) AS largest_min_total, max(max_total) AS largest_max_total FROM $expense_totals
