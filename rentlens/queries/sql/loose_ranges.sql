-- The range texts that the loose parser accepts.
SELECT text, try_cast(ends[1] AS DOUBLE) AS minprice, try_cast(ends[2] AS DOUBLE) AS maxprice
FROM (
    SELECT text,
           [regexp_replace(piece, '\A[[:space:]]+|[[:space:]]+\z', '', 'g')
            FOR piece IN string_split(text, '-')[1:2]] AS ends
    FROM $range_texts
)
WHERE len([piece FOR piece IN ends
           IF regexp_full_match(piece, '\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?')]) = 2
