-- The postcodes of recorded fraud, clustered by density.
-- uses: located_history, near_postcodes
WITH RECURSIVE counts AS (
    SELECT postcode, count(*) AS frauds FROM located_history WHERE located AND label = 'fraud' GROUP BY postcode
), places AS (
    SELECT a.postcode, a.frauds, sum(b.frauds) >= 15 AS is_core
    FROM counts a JOIN near_postcodes USING (postcode) JOIN counts b ON b.postcode = neighbour GROUP BY ALL
), near_cores AS (
    SELECT a.postcode, a.is_core, neighbour
    FROM places a JOIN near_postcodes USING (postcode) JOIN places b ON b.postcode = neighbour AND b.is_core
), reached(core, other) AS (
    SELECT postcode, postcode FROM places WHERE is_core
    UNION SELECT core, neighbour FROM reached JOIN near_cores ON postcode = other
)
SELECT postcode, frauds, p.is_core, min(other) AS hotspot_id
FROM places p LEFT JOIN near_cores USING (postcode) LEFT JOIN reached ON core = neighbour
GROUP BY ALL
