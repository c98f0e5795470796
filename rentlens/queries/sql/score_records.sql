SELECT *, sent_at::DATE AS day
FROM $decoded_records
WHERE property IS NOT NULL AND topic IN ('amenity', 'expense', 'reviewscore', 'schoolscore')
