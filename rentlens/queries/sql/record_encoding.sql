SELECT topic, property,
       hex(coalesce(try_cast(property AS INTEGER)::BIT, property::BIT)::BLOB) AS key_hex,
       hex(coalesce(encode(text_value), num_value::BIT::BLOB)) AS value_hex
FROM $all_detail_records
