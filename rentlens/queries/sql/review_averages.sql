SELECT property, avg_sentiment, avg_rating FROM $review_score
