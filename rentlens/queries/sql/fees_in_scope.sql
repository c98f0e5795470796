SELECT property, cost, fee_type FROM expenses SEMI JOIN $rents_in_scope USING (property)
