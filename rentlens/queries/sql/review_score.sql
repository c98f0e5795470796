SELECT * FROM $all_review_scores SEMI JOIN $listings_in_scope USING (property)
