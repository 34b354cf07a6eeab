-- Terminals that many victims used in the 30 days before their first fraud.
-- uses: clean_history
WITH visits AS (
    SELECT *, min(txn_ts) FILTER (label = 'fraud') OVER (PARTITION BY card_id) AS first_fraud,
           txn_ts >= first_fraud - INTERVAL 720 HOUR AND txn_ts < first_fraud AS exposed
    FROM clean_history
)
SELECT pos_id, count(DISTINCT card_id) AS cards, count(DISTINCT card_id) FILTER (exposed) AS victims,
       victims / cards AS victim_share,
       min(txn_ts) FILTER (exposed) AS first_visit_ts, max(txn_ts) FILTER (exposed) AS last_visit_ts
FROM visits WHERE label = 'genuine' AND pos_id IS NOT NULL
GROUP BY pos_id HAVING victims >= 3 AND victims * 5 >= cards
