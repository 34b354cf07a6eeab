-- The recorded fraud rate within 25 km of each postcode.
-- uses: clean_history, near_postcodes
SELECT n.postcode, count(*) AS neighbours, sum(c.labelled)::BIGINT AS labelled, sum(c.frauds)::BIGINT AS frauds,
       sum(c.frauds) / sum(c.labelled) AS fraud_rate
FROM near_postcodes n LEFT JOIN (
    SELECT postcode, count(label) AS labelled, count(*) FILTER (label = 'fraud') AS frauds
    FROM clean_history GROUP BY ALL
) c ON c.postcode = neighbour
GROUP BY n.postcode HAVING sum(c.labelled) > 0
