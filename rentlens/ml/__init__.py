"""Models of sentiment, ratings, rents and market structure."""
