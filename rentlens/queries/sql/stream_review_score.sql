SELECT property, sentences, review_score FROM $review_score
