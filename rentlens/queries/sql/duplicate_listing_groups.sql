WITH RECURSIVE
labels AS (
    SELECT id, zip, unnest(['name', 'address']) AS field,
           translate(trim(regexp_replace(unnest([name, address]), '[[:space:]]+', ' ', 'g'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM rental_property
),
edges AS (
    SELECT a.id AS a, b.id AS b
    FROM labels a JOIN labels b USING (zip, field, text)
    WHERE text <> ''
),
reached(origin, property) AS (
    SELECT id, id FROM rental_property
    UNION
    SELECT origin, b FROM reached JOIN edges ON property = a WHERE b > origin
)
SELECT property, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY property
