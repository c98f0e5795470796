SELECT property, id, content, rating FROM review SEMI JOIN $listings_in_scope USING (property)
