SELECT review_id, position, property, rating, sentence
FROM $graded_sentences SEMI JOIN $listings_in_scope USING (property)
