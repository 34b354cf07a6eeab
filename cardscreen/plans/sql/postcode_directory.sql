-- One row for each postcode key, from its first line in the postcode file.
SELECT postcode, CASE WHEN located THEN lat END AS lat, CASE WHEN located THEN lon END AS lon,
       nullif(town, '') AS town, nullif(area, '') AS area, located
FROM (
    SELECT * EXCLUDE (postcode),
           coalesce(isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS located,
           CASE WHEN regexp_full_match(postcode, '[0-9]{1,4}') THEN lpad(postcode, 5, '0')
                ELSE nullif(postcode, '') END AS postcode
    FROM postcodes
)
WHERE postcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY seq) = 1
