SELECT *
FROM property_school JOIN $school_directory USING (school)
WHERE property IN (SELECT id FROM rental_property)
