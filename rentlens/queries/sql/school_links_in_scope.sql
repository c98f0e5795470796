SELECT * FROM $all_school_links SEMI JOIN $listings_in_scope USING (property)
