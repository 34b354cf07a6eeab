-- Each month's 20 terminals with the most recorded fraud.
-- uses: clean_history
WITH months AS (
    SELECT txn_month, date_trunc('month', txn_ts) AS first_day, pos_id, count(*) AS labelled,
           count(*) FILTER (label = 'fraud') AS frauds, count(DISTINCT card_id) FILTER (label = 'fraud') AS fraud_cards
    FROM clean_history WHERE label IS NOT NULL AND pos_id IS NOT NULL GROUP BY ALL
)
SELECT m.txn_month, m.pos_id,
       (row_number() OVER (PARTITION BY m.txn_month ORDER BY m.frauds DESC, m.labelled, m.pos_id))::INT AS month_rank,
       m.labelled, m.frauds, m.fraud_cards, m.frauds / m.labelled AS fraud_rate, coalesce(p.frauds, 0) AS prev_frauds
FROM months m LEFT JOIN months p ON p.pos_id = m.pos_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
WHERE m.frauds > 0
QUALIFY month_rank <= 20
