-- Each card's position: the later of the stored one and its latest genuine history row.
-- uses: clean_history, starting_positions
WITH latest AS (
    FROM clean_history WHERE label = 'genuine'
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY txn_ts DESC, seq DESC) = 1
), compared AS (
    SELECT card_id, c.postcode AS stored, h.postcode AS seen, txn_ts, start_ts,
           txn_ts IS NOT NULL AND (start_ts IS NULL OR start_ts < txn_ts) AS newer
    FROM card_lookup c JOIN starting_positions USING (card_id) LEFT JOIN latest h USING (card_id)
)
SELECT card_id, if(newer, seen, stored) AS postcode, if(newer, txn_ts, start_ts) AS position_ts,
       CASE WHEN newer THEN 'history' WHEN start_ts IS NOT NULL THEN 'stored' ELSE 'none' END AS origin
FROM compared
