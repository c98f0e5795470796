WITH centred AS (
    SELECT *, median(rent::DOUBLE) OVER (PARTITION BY zip) AS median_rent
    FROM $known_rents
    WHERE rent IS NOT NULL AND zip IS NOT NULL
)
SELECT *, median(abs(rent - median_rent)) OVER (PARTITION BY zip) AS deviation,
       CASE WHEN rent > median_rent THEN 'high' ELSE 'low' END AS side
FROM centred
QUALIFY deviation > 0 AND abs(rent - median_rent) > 3.5 * deviation
