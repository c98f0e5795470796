SELECT property, amenity FROM property_amenity_map SEMI JOIN $listings_in_scope USING (property)
