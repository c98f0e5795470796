SELECT * FROM $all_detail_records SEMI JOIN $listings_in_scope USING (property)
