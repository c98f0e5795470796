SELECT property, fee_type, low, high FROM expenses JOIN $strict_ranges ON cost = text
