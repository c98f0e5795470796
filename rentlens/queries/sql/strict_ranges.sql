-- The range texts that the strict parser accepts.
SELECT text, low::BIGINT AS low, high::BIGINT AS high
FROM (
    SELECT text,
           try_cast(split_part(text, '-', 1) AS INTEGER) AS low,
           try_cast(split_part(text, '-', 2) AS INTEGER) AS high
    FROM $range_texts
    WHERE regexp_full_match(text, '\+?[0-9]+-\+?[0-9]+-*')
)
WHERE low IS NOT NULL AND high IS NOT NULL
