-- The rows of the enclosing statement's table "inputs", each with its outcome and reason.
-- Optional columns vary the rules: min_score, max_kmh, trial (a separate run) and turn (an order ahead of seq).
WITH checked AS (
    SELECT *, CASE WHEN card_id IS NULL THEN 'no_card'
                   WHEN amount IS NULL OR isnan(amount) THEN 'bad_amount'
                   WHEN amount > coalesce(ucl, 0) THEN 'over_limit'
                   WHEN coalesce(credit_score, 0) < coalesce(min_score, 200) THEN 'low_score'
                   WHEN txn_ts IS NULL THEN 'bad_timestamp' END AS early_reason,
           coalesce(trial, '') AS run_name
    FROM (FROM inputs UNION ALL BY NAME
          SELECT 0 AS min_score, 0 AS max_kmh, '' AS trial, NULL::TIMESTAMP AS turn WHERE false)
), flagged AS (
    SELECT run_name, 'too_fast' AS speed_reason, unnest(list_reduce(
        list({'ts': txn_ts, 'lat': lat, 'lon': lon, 'seqs': [seq]} ORDER BY turn, seq),
        lambda a, b: CASE
            WHEN a.lat + b.lat IS NOT NULL AND (b.ts <= a.ts OR 111.18957696 * degrees(2 * asin(least(1, sqrt(
                pow(sin(radians(b.lat - a.lat) / 2), 2)
                + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))
                / (date_diff('second', a.ts, b.ts) / 3600) > coalesce(max_kmh, 500))
            THEN {'ts': a.ts, 'lat': a.lat, 'lon': a.lon, 'seqs': a.seqs || b.seqs}
            ELSE {'ts': b.ts, 'lat': b.lat, 'lon': b.lon, 'seqs': a.seqs} END,
        first({'ts': start_ts, 'lat': start_lat, 'lon': start_lon, 'seqs': []::BIGINT[]})).seqs) AS seq
    FROM checked WHERE early_reason IS NULL GROUP BY run_name, max_kmh, card_id
)
SELECT *, coalesce(early_reason, speed_reason) AS reason,
       CASE WHEN reason IS NULL THEN 'genuine'
            WHEN reason IN ('over_limit', 'low_score', 'too_fast') THEN 'fraud' ELSE 'rejected' END AS outcome
FROM checked LEFT JOIN flagged USING (run_name, seq)
